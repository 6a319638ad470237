WITH widths AS (
    SELECT table_name, column_count AS width FROM ${backup_store}
), strays AS (
    SELECT DISTINCT status FROM store_markets
    WHERE status NOT IN (
        'active', 'closed', 'settled', 'finalized', 'halted',
        'inactive', 'canceled', 'determined', 'unopened', 'initialized'
    )
), violations AS ${trade_price_violations},
-- A check passes when its count lies between least and most.
checks (check_id, least, most, otherwise, observed) AS (
    SELECT 't1', 6, NULL, 'FAIL', count(*) FROM widths
    UNION ALL SELECT 't2', 11, NULL, 'FAIL', width FROM widths WHERE table_name = 'store_series'
    UNION ALL SELECT 't3', 28, NULL, 'FAIL', width FROM widths WHERE table_name = 'store_markets'
    UNION ALL SELECT 't4', 8, NULL, 'FAIL', width FROM widths WHERE table_name = 'store_trades'
    UNION ALL SELECT 't5a', 1, NULL, 'FAIL', count(*) FROM store_series
    UNION ALL SELECT 't5b', 1, NULL, 'FAIL', count(*) FROM store_markets
    UNION ALL SELECT 't5c', 1, NULL, 'FAIL', count(*) FROM store_trades
    UNION ALL SELECT 't6a', 0, 0, 'FAIL', count(*) - count(DISTINCT ticker) FROM store_series
    UNION ALL SELECT 't6b', 0, 0, 'FAIL', count(*) - count(DISTINCT ticker) FROM store_markets
    UNION ALL SELECT 't6c', 0, 0, 'FAIL', count(*) - count(DISTINCT trade_id) FROM store_trades
    UNION ALL SELECT 't7a', 0, 0, 'FAIL', count(*) - count(ticker) FROM store_series
    UNION ALL SELECT 't7b', 0, 0, 'FAIL', count(*) - count(ticker) FROM store_trades
    UNION ALL SELECT 't7c', 0, 0, 'FAIL', count(*) - count(created_time) FROM store_trades
    UNION ALL SELECT 't8a', 0, 0, 'FAIL', count(*) FROM store_markets WHERE last_price_dollars < 0
    UNION ALL SELECT 't8b', 0, 0, 'FAIL', count(*) FROM violations WHERE is_negative
    UNION ALL SELECT 't9', 0, 0, 'WARN', count(*) FROM violations WHERE is_off_pair
    UNION ALL SELECT 't10', 0, 0, 'WARN', count(*) FROM strays
    UNION ALL SELECT 't11a', 1, NULL, 'FAIL', count(*) FROM ingestion_log WHERE status = 'success'
    UNION ALL SELECT 't11b', 0, 0, 'WARN', count(*) FROM ingestion_log
        WHERE status = 'running' AND started_at < TIMESTAMPTZ '2025-03-31 11:00:00+00'
    UNION ALL SELECT 't13a', 1, NULL, 'WARN', count(*) FROM store_trades
        WHERE ingested_at > TIMESTAMPTZ '2025-03-30 12:00:00+00'
    UNION ALL SELECT 't13b', 1, NULL, 'WARN', count(*) FROM store_markets
        WHERE ingested_at > TIMESTAMPTZ '2025-03-30 12:00:00+00'
)
SELECT
    check_id,
    if(observed < least OR observed > most, otherwise, 'PASS') AS status,
    observed,
    if(check_id = 't10', (SELECT string_agg(status, ', ' ORDER BY status) FROM strays), NULL)
        AS unknown_statuses
FROM checks
