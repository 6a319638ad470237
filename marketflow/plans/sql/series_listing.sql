SELECT
    category, ticker, title, frequency,
    if(tags IS NULL, NULL, coalesce(list_aggregate(tags, 'string_agg', ', '), '')) AS tags
FROM store_series
ORDER BY category NULLS LAST, ticker
