-- The last loaded snapshot of each market.
SELECT * FROM lake_markets
QUALIFY row_number() OVER (
    PARTITION BY ticker
    ORDER BY ingested_at DESC NULLS LAST, updated_time DESC NULLS LAST, record_metadata DESC
) = 1
