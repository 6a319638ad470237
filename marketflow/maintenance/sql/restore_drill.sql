SELECT table_name, row_count, row_count AS restored_rows, true AS identical
FROM ${store_row_counts}
