WITH traded AS (
    SELECT category, market_status, count(*) AS trades, sum(quantity) AS total_contracts
    FROM ${semantic_fact_rows}
    GROUP BY ALL
)
SELECT
    coalesce(listed.category, traded.category) AS category,
    coalesce(listed.market_status, traded.market_status) AS market_status,
    coalesce(listed.market_count, 0) AS market_count,
    total_volume,
    coalesce(trades, 0) AS trade_count,
    total_contracts
FROM ${semantic_market_metrics} AS listed
FULL JOIN traded
    ON listed.category IS NOT DISTINCT FROM traded.category
    AND listed.market_status IS NOT DISTINCT FROM traded.market_status
