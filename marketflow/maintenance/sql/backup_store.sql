SELECT table_name, '20250331_120000' AS backup_name, row_count, count(*)::INT AS column_count
FROM ${store_row_counts} JOIN information_schema.columns USING (table_name)
GROUP BY ALL
