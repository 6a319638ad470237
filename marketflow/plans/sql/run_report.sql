SELECT
    coalesce(log.endpoint, 'TOTAL') AS endpoint,
    grouping(log.endpoint) = 1 AS is_total,
    count(*) AS runs,
    count(*) FILTER (status = 'error') AS errors,
    coalesce(sum(records_fetched), 0)::BIGINT AS fetched,
    coalesce(sum(records_upserted), 0)::BIGINT AS upserted,
    CASE grouping(log.endpoint)
        WHEN 1 THEN (epoch_us(max(completed_at)) - epoch_us(min(started_at))) // 1000
        ELSE coalesce(sum(duration_ms), 0)::BIGINT
    END AS time_ms
FROM ingestion_log AS log
GROUP BY ROLLUP (log.endpoint)
