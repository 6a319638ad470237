-- A double is rounded through its text, so that it rounds as written.
WITH later AS (
    SELECT
        lake.* EXCLUDE (record_metadata) REPLACE (
            try_cast(lake.last_price_dollars::VARCHAR AS DECIMAL(10, 4)) AS last_price_dollars,
            try_cast(lake.yes_bid_dollars::VARCHAR AS DECIMAL(10, 4)) AS yes_bid_dollars,
            try_cast(lake.yes_ask_dollars::VARCHAR AS DECIMAL(10, 4)) AS yes_ask_dollars,
            try_cast(lake.no_bid_dollars::VARCHAR AS DECIMAL(10, 4)) AS no_bid_dollars,
            try_cast(lake.no_ask_dollars::VARCHAR AS DECIMAL(10, 4)) AS no_ask_dollars,
            try_cast(lake.volume_fp::VARCHAR AS DECIMAL(20, 2)) AS volume_fp,
            try_cast(lake.volume_24h_fp::VARCHAR AS DECIMAL(20, 2)) AS volume_24h_fp,
            try_cast(lake.open_interest_fp::VARCHAR AS DECIMAL(20, 2)) AS open_interest_fp,
            try_cast(lake.liquidity_dollars::VARCHAR AS DECIMAL(20, 4)) AS liquidity_dollars,
            try_cast(lake.notional_value_dollars::VARCHAR AS DECIMAL(10, 4))
                AS notional_value_dollars
        ),
        if(store.ticker IS NULL, 'inserted', 'replaced') AS outcome
    FROM ${current_markets} AS lake LEFT JOIN store_markets AS store ON store.ticker = lake.ticker
    WHERE lake.ingested_at > coalesce(store.ingested_at, '-infinity')
)
SELECT * FROM later
UNION ALL
SELECT *, 'kept' FROM store_markets ANTI JOIN later USING (ticker)
