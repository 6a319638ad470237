WITH raw (table_name, ingested_at, record) AS (
    SELECT 'lake_series', ingested_at, try_cast(record_metadata AS JSON) FROM lake_series
    UNION ALL
    SELECT 'lake_markets', ingested_at, try_cast(record_metadata AS JSON) FROM lake_markets
    UNION ALL
    SELECT 'lake_trades', ingested_at, try_cast(record_metadata AS JSON) FROM lake_trades
), members AS (
    SELECT table_name, ingested_at, member.key AS column_name, member.type AS json_type
    FROM raw, json_each(record) AS member
    WHERE json_type(record) = 'OBJECT'
)
SELECT
    table_name,
    column_name AS field_name,
    count(*) AS row_count,
    count(*) FILTER (json_type = 'NULL') AS null_count,
    min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen
FROM members ANTI JOIN information_schema.columns USING (table_name, column_name)
GROUP BY ALL
