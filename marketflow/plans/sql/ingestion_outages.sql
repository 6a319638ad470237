WITH successes AS (
    SELECT DISTINCT endpoint, started_at AS gap_start
    FROM ingestion_log
    WHERE status = 'success' AND started_at <= TIMESTAMPTZ '2025-03-31 12:00:00+00'
), followed AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY endpoint ORDER BY gap_start) AS next_success
    FROM successes
), gaps AS (
    SELECT *, coalesce(next_success, TIMESTAMPTZ '2025-03-31 12:00:00+00') AS gap_end FROM followed
)
SELECT
    endpoint, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    (
        SELECT count(*) FROM ingestion_log AS log
        WHERE log.endpoint = gaps.endpoint AND status = 'error'
            AND started_at > gap_start AND started_at < gap_end
    ) AS failed_runs,
    next_success IS NULL AS is_open
FROM gaps
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
