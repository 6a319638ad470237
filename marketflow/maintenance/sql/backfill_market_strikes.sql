WITH texts AS (
    SELECT
        ticker, ingested_at, strike_type,
        try_cast(record_metadata AS JSON) ->> '$.floor_strike' AS floor_strike,
        try_cast(record_metadata AS JSON) ->> '$.cap_strike' AS cap_strike
    FROM lake_markets
)
SELECT
    ticker, ingested_at, strike_type,
    try_cast(regexp_extract(COLUMNS('_strike$'), '^ *([-+.0-9eE]+) *$', 1) AS DOUBLE)
FROM texts
