WITH kept AS (
    SELECT ticker, ingested_at, status
    FROM lake_markets
    WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, ingested_at ORDER BY updated_time DESC NULLS LAST, record_metadata DESC
    ) = 1
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticker ORDER BY ingested_at)
            - row_number() OVER (PARTITION BY ticker, status ORDER BY ingested_at) AS period_no
    FROM kept
), periods AS (
    SELECT ticker, status, min(ingested_at) AS valid_from, count(*) AS snapshots
    FROM numbered
    GROUP BY ticker, status, period_no
)
SELECT
    ticker, valid_from,
    lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from) AS valid_to,
    status, snapshots
FROM periods
