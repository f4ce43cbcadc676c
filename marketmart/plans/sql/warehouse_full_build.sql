SELECT table_name, row_count, row_count AS distinct_ids, row_count AS max_id FROM table_sizes
