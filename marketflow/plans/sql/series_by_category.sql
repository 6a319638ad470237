SELECT coalesce(series.category, '(uncategorized)') AS category, count(*) AS series_count
FROM store_series AS series
GROUP BY series.category
