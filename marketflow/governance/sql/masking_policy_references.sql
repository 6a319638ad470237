WITH attached AS (
    SELECT
        table_name,
        column_name,
        CASE
            WHEN table_name = 'lake_markets' AND column_name LIKE '%_fp' THEN 'column'
            WHEN column_name = 'trade_id' THEN 'column_tag'
            WHEN data_type = 'DOUBLE' THEN 'table_tag'
        END AS origin
    FROM information_schema.columns
    WHERE table_name IN ('lake_markets', 'lake_trades')
)
SELECT table_name, column_name, policy_name, origin, tag_name
FROM attached
JOIN (VALUES
    ('column', 'volume_mask', NULL),
    ('column_tag', 'trade_id_mask', 'pii_data'),
    ('table_tag', 'price_mask', 'market_data')
) AS policies (origin, policy_name, tag_name) USING (origin)
