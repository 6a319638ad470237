WITH quotes AS (
    SELECT ticker, ingested_at AS quoted_at, yes_bid_dollars, yes_ask_dollars
    FROM lake_markets
    WHERE ingested_at IS NOT NULL AND yes_bid_dollars IS NOT NULL AND yes_ask_dollars IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, ingested_at ORDER BY updated_time DESC NULLS LAST, record_metadata DESC
    ) = 1
)
SELECT
    trade_id, trades.ticker, created_time, yes_price_dollars,
    quoted_at, yes_bid_dollars, yes_ask_dollars
FROM ${distinct_trades} AS trades
ASOF LEFT JOIN quotes ON trades.ticker = quotes.ticker AND created_time >= quoted_at
