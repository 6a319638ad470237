-- A double is rounded through its text, so that 0.35 gives 0.4.
SELECT 'admin' AS reader, ticker, status, ingested_at, COLUMNS('_dollars$'), COLUMNS('_fp$')
FROM lake_markets
UNION ALL
SELECT
    'analyst', ticker, status, ingested_at,
    COLUMNS('_dollars$')::VARCHAR::DECIMAL(38, 1)::DOUBLE, COLUMNS('_fp$')
FROM lake_markets
UNION ALL
SELECT 'public', ticker, status, ingested_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, 0, 0
FROM lake_markets
