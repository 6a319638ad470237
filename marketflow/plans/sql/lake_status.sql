WITH loads AS (
    SELECT 'lake_markets' AS table_name, ingested_at FROM lake_markets
    UNION ALL SELECT 'lake_series', ingested_at FROM lake_series
    UNION ALL SELECT 'lake_trades', ingested_at FROM lake_trades
)
SELECT
    table_name,
    count(loads.table_name) AS row_count,
    coalesce(strftime(timezone('UTC', max(ingested_at)), '%Y-%m-%d %H:%M:%S'), 'no data')
        AS latest_ingest
FROM (VALUES ('lake_markets'), ('lake_series'), ('lake_trades')) AS names (table_name)
LEFT JOIN loads USING (table_name)
GROUP BY table_name
ORDER BY table_name
