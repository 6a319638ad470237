WITH markets AS ${markets_with_series},
masked (role_name, category, volume, liquidity, price) AS (
    SELECT 'DATA_ADMIN', category, volume_fp, liquidity_dollars, last_price_dollars FROM markets
    UNION ALL
    SELECT
        'ANALYST', category, volume_fp,
        liquidity_dollars::VARCHAR::DECIMAL(38, 1)::DOUBLE,
        last_price_dollars::VARCHAR::DECIMAL(38, 1)::DOUBLE
    FROM markets
    UNION ALL
    SELECT 'PUBLIC', category, 0, NULL, NULL FROM markets
)
SELECT
    role_name,
    category,
    count(*) AS market_count,
    sum(volume) AS total_volume,
    sum(liquidity) AS total_liquidity,
    avg(price) AS avg_price
FROM masked
GROUP BY ALL
