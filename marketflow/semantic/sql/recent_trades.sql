SELECT * EXCLUDE (ingested_at, record_metadata)
FROM ${distinct_trades}
ORDER BY created_time DESC, trade_id
LIMIT 20
