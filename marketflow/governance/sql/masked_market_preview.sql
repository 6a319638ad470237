WITH masked AS (
    SELECT
        if(reader = 'admin', 'ACCOUNTADMIN', upper(reader)) AS role_name,
        unnest([true, false]) AS priced_only,
        if(reader = 'public', '***RESTRICTED***', ticker) AS ticker,
        last_price_dollars, yes_bid_dollars, volume_24h_fp
    FROM ${masked_markets_by_role}
)
SELECT * FROM masked
WHERE NOT priced_only OR last_price_dollars IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY role_name, priced_only
    ORDER BY
        ticker, last_price_dollars NULLS LAST, yes_bid_dollars NULLS LAST, volume_24h_fp NULLS LAST
) <= 5
