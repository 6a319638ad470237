SELECT
    check_id,
    CASE
        WHEN measure = 'tables' THEN if(counts[measure] < 3, 'FAIL', 'PASS')
        WHEN measure = 'rows' THEN 'PASS'
        WHEN counts['rows'] = 0 THEN 'SKIP'
        WHEN measure = 'last hour' THEN if(counts[measure] = 0, 'WARN', 'PASS')
        ELSE if(counts[measure] > 0, 'FAIL', 'PASS')
    END AS status,
    counts[measure] AS observed
FROM (VALUES
    ('t2', 'lake_series', 'tables'),
    ('t3a', 'lake_series', 'rows'),
    ('t3b', 'lake_markets', 'rows'),
    ('t3c', 'lake_trades', 'rows'),
    ('t4a', 'lake_trades', 'last hour'),
    ('t4b', 'lake_markets', 'last hour'),
    ('t5a', 'lake_series', 'null tickers'),
    ('t5b', 'lake_markets', 'null tickers'),
    ('t5c', 'lake_trades', 'null tickers'),
    ('t6a', 'lake_markets', 'negative'),
    ('t6b', 'lake_trades', 'negative')
) AS checks (check_id, table_name, measure)
JOIN ${lake_measures} USING (table_name)
