WITH tables (table_name, key_column) AS (
    VALUES ('app_users', 'user_id'), ('feature_store', 'user_id'), ('acquisition', 'user_id'),
           ('pltv_predictions', 'user_id'), ('user_segments', 'user_id'),
           ('app_events', 'event_id'), ('card_transactions', 'tx_id')
), counts AS (
    SELECT table_name, key, count(*) AS n FROM $table_keys GROUP BY table_name, key
)
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(max(n) FILTER (key IS NULL), 0) AS null_key_rows,
       count(key) AS distinct_keys,
       count(key) FILTER (n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM tables LEFT JOIN counts USING (table_name)
GROUP BY table_name, key_column
