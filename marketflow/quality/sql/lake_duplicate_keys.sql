WITH keys (table_name, copies) AS (
    SELECT 'lake_series', count(*) FROM lake_series GROUP BY ticker
    UNION ALL SELECT 'lake_markets', count(*) FROM lake_markets GROUP BY ticker
    UNION ALL SELECT 'lake_trades', count(*) FROM lake_trades GROUP BY trade_id
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(max(copies), 0) AS max_copies,
    if(row_count = distinct_keys, 'PASS', 'FAIL') AS status
FROM (VALUES ('lake_series'), ('lake_markets'), ('lake_trades')) AS names (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
