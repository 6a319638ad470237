WITH sides AS (
    SELECT
        taker_side,
        count(*) AS trade_count,
        sum(count_fp)::DECIMAL(30, 2) AS total_contracts,
        (sum(yes_price_dollars) * 10000)::HUGEINT / count(yes_price_dollars) AS mean_in_points
    FROM store_trades
    GROUP BY ALL
)
SELECT
    * EXCLUDE (mean_in_points),
    try_cast(round(mean_in_points)::BIGINT * 0.0001 AS DECIMAL(6, 4)) AS avg_yes_price
FROM sides
