SELECT * FROM ingestion_log WHERE status != 'running'
UNION ALL
SELECT * REPLACE (
    TIMESTAMPTZ '2025-03-31 12:00:00+00' AS completed_at,
    'error' AS status,
    'Pipeline stopped by manage.sh' AS error_message
)
FROM ingestion_log AS log
WHERE log.status = 'running'
