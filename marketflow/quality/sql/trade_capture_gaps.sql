WITH compared AS (
    SELECT
        markets.ticker,
        count(trade_id) AS trade_count,
        volume_fp AS reported,
        coalesce(sum(count_fp), 0)::DECIMAL(31, 2) AS captured
    FROM store_markets AS markets
    LEFT JOIN store_trades AS trades
        ON trades.ticker = markets.ticker AND trades.created_time <= markets.ingested_at
    GROUP BY ALL
)
SELECT *, (reported - captured)::DECIMAL(31, 2) AS missing FROM compared WHERE reported != captured
