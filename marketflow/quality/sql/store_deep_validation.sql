WITH violations AS ${trade_price_violations},
counts (check_id, if_any, observed) AS (
    SELECT table_name, 'PASS', column_count FROM ${backup_store}
    UNION ALL SELECT 'dup_series', 'FAIL', count(*) FILTER (copies > 1)
        FROM (SELECT count(*) AS copies FROM store_series GROUP BY ticker)
    UNION ALL SELECT 'dup_markets', 'FAIL', count(*) FILTER (copies > 1)
        FROM (SELECT count(*) AS copies FROM store_markets GROUP BY ticker)
    UNION ALL SELECT 'dup_trades', 'FAIL', count(*) FILTER (copies > 1)
        FROM (SELECT count(*) AS copies FROM store_trades GROUP BY trade_id)
    UNION ALL SELECT 'null_series', 'FAIL', count(*) - count(ticker || title) FROM store_series
    UNION ALL SELECT 'null_trades', 'FAIL', count(*) - count(ticker || created_time)
        FROM store_trades
    UNION ALL SELECT 'negative_markets', 'FAIL', count(*) FROM store_markets
        WHERE last_price_dollars < 0
    UNION ALL SELECT 'negative_trades', 'FAIL', count(*) FROM violations WHERE is_negative
    UNION ALL SELECT 'price_pair', 'WARN', count(*) FROM violations WHERE is_off_pair
    UNION ALL SELECT 'stale_running', 'WARN', count(*) FROM ingestion_log
        WHERE status = 'running' AND started_at < TIMESTAMPTZ '2025-03-31 11:00:00+00'
    UNION ALL SELECT 'recent_errors', 'WARN', count(*) FROM ingestion_log
        WHERE status = 'error' AND started_at > TIMESTAMPTZ '2025-03-30 12:00:00+00'
    UNION ALL SELECT 'orphans', 'PASS', count(*) FROM ${orphan_trade_tickers}
), checks AS (
    SELECT check_id, if(observed > 0, if_any, 'PASS') AS status, observed FROM counts
)
SELECT * FROM checks
UNION ALL
SELECT
    name,
    if(EXISTS (FROM checks WHERE status = 'FAIL'), 'FAIL', 'PASS'),
    (SELECT count(*) FROM checks WHERE status = counted)
FROM (VALUES ('passed', 'PASS'), ('warned', 'WARN'), ('failed', 'FAIL')) AS summary (name, counted)
