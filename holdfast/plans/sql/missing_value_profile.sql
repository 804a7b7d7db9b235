SELECT table_name, column_name, row_count,
       row_count - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (CASE
           WHEN data_type = 'string' THEN false
           WHEN data_type IN ('date', 'timestamp_ntz')
               THEN try_cast(value AS TIMESTAMP) >= TIMESTAMP '2026-05-13'
           WHEN column_name = 'age' THEN try_cast(value AS DOUBLE) NOT BETWEEN 14 AND 75
           ELSE table_name = 'feature_store' AND try_cast(value AS DOUBLE) < 0
       END) AS out_of_range_count,
       (null_count + empty_count + out_of_range_count) / nullif(row_count, 0) AS bad_share
FROM $catalog_profile LEFT JOIN $source_cells USING (table_name, column_name, data_type)
GROUP BY table_name, column_name, row_count
