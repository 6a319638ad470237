SELECT
    category,
    result,
    sum(open_interest_fp) AS total_open_interest,
    avg(last_price_dollars) AS avg_price,
    count(*) FILTER (status = 'active') AS active_market_count
FROM ${markets_with_series}
GROUP BY ALL
