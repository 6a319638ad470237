SELECT 'store_series' AS table_name, count(*) AS row_count FROM store_series
UNION ALL SELECT 'store_markets', count(*) FROM store_markets
UNION ALL SELECT 'store_trades', count(*) FROM store_trades
UNION ALL SELECT 'store_category_tags', count(*) FROM store_category_tags
UNION ALL SELECT 'store_sports_filters', count(*) FROM store_sports_filters
UNION ALL SELECT 'ingestion_log', count(*) FROM ingestion_log
ORDER BY table_name
