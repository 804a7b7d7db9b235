SELECT table_name, row_count, count(*)::INT AS column_count, sum(null_count)::BIGINT AS null_cells
FROM $missing_value_profile
GROUP BY table_name, row_count
