-- The last loaded row of each series.
SELECT * FROM lake_series
QUALIFY row_number() OVER (
    PARTITION BY ticker
    ORDER BY ingested_at DESC NULLS LAST, last_updated_ts DESC NULLS LAST, record_metadata DESC
) = 1
