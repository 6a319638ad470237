SELECT
    category,
    count(*) AS market_count,
    sum(volume_fp) AS total_volume,
    sum(open_interest_fp) AS total_oi
FROM ${markets_with_series}
WHERE status = 'active' AND series_ticker IS NOT NULL
GROUP BY ALL
