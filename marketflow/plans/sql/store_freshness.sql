WITH stored AS (
    SELECT 'store_trades' AS table_name, created_time AS source_time, ingested_at FROM store_trades
    UNION ALL SELECT 'store_markets', updated_time, ingested_at FROM store_markets
    UNION ALL SELECT 'store_series', last_updated_ts, ingested_at FROM store_series
), aged AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2025-03-31 12:00:00+00') - epoch_us(ingested_at) AS age_us
    FROM stored
)
SELECT
    table_name,
    count(aged.table_name) AS row_count,
    max(source_time) AS latest_record,
    round(min(age_us) * 0.000001)::BIGINT || 's ago' AS last_ingest
FROM (VALUES ('store_trades'), ('store_markets'), ('store_series')) AS names (table_name)
LEFT JOIN aged USING (table_name)
GROUP BY table_name
