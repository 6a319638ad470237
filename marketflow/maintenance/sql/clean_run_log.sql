SELECT * FROM ingestion_log WHERE started_at >= TIMESTAMPTZ '2025-03-01 12:00:00+00'
