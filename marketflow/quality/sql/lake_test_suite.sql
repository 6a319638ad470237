SELECT
    check_id,
    CASE
        WHEN measure IN ('last day', 'negative') AND counts['rows'] = 0 THEN 'SKIP'
        WHEN measure = 'last day' AND counts[measure] = 0 THEN 'WARN'
        WHEN measure = 'negative' AND counts[measure] > 0 OR counts[measure] < minimum THEN 'FAIL'
        ELSE 'PASS'
    END AS status,
    counts[measure] AS observed
FROM (VALUES
    ('t2', 'lake_series', 'tables', 3),
    ('t3', 'lake_series', 'columns', 10),
    ('t4', 'lake_markets', 'columns', 28),
    ('t5', 'lake_trades', 'columns', 7),
    ('t8a', 'lake_series', 'rows', 0),
    ('t8b', 'lake_markets', 'rows', 0),
    ('t8c', 'lake_trades', 'rows', 0),
    ('t9a', 'lake_trades', 'last day', 0),
    ('t9b', 'lake_markets', 'last day', 0),
    ('t10a', 'lake_markets', 'negative', 0),
    ('t10b', 'lake_trades', 'negative', 0)
) AS checks (check_id, table_name, measure, minimum)
JOIN ${lake_measures} USING (table_name)
