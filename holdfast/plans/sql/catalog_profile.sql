WITH sizes (table_name, row_count) AS (
    SELECT 'app_users', count(*) FROM app_users
    UNION ALL SELECT 'app_events', count(*) FROM app_events
    UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions
    UNION ALL SELECT 'user_products', count(*) FROM user_products
    UNION ALL SELECT 'acquisition', count(*) FROM acquisition
    UNION ALL SELECT 'pltv_predictions', count(*) FROM pltv_predictions
    UNION ALL SELECT 'user_segments', count(*) FROM user_segments
    UNION ALL SELECT 'feature_store', count(*) FROM feature_store
    UNION ALL SELECT 'channel_romi', count(*) FROM channel_romi
)
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       CASE data_type
           WHEN 'INTEGER' THEN 'int'
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(data_type)
       END AS data_type,
       row_count
FROM sizes JOIN information_schema.columns USING (table_name)
