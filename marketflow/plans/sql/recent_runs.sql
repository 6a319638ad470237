SELECT history.* EXCLUDE (error_message, completed)
FROM ${run_history} AS history JOIN ingestion_log USING (log_id)
WHERE started_at > TIMESTAMPTZ '2025-03-30 12:00:00+00'
ORDER BY started_at DESC, log_id DESC
LIMIT 20
