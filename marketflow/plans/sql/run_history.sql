SELECT
    log_id, endpoint, records_fetched, records_upserted, status, error_message,
    format('{}ms', duration_ms) AS duration,
    strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S') AS started,
    strftime(timezone('UTC', completed_at), '%Y-%m-%d %H:%M:%S') AS completed
FROM ingestion_log
ORDER BY started_at DESC, log_id DESC
LIMIT 30
