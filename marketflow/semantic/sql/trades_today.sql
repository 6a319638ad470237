SELECT
    count(*) AS trade_count,
    sum(count_fp) AS total_contracts,
    avg(yes_price_dollars) AS avg_yes_price
FROM ${distinct_trades}
WHERE created_time >= TIMESTAMPTZ '2025-03-31 00:00:00+00'
