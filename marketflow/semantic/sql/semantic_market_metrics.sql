SELECT
    category,
    status AS market_status,
    sum(volume_fp) AS total_volume,
    sum(volume_24h_fp) AS total_volume_24h,
    avg(last_price_dollars) AS avg_price,
    sum(open_interest_fp) AS total_open_interest,
    sum(liquidity_dollars) AS total_liquidity,
    count(*) AS market_count,
    count(*) FILTER (status = 'active') AS active_market_count
FROM ${markets_with_series}
GROUP BY ALL
