-- Every value of the source tables as text; nulls and NaN are left out.
WITH all_rows AS (
    SELECT 'app_users' AS table_name, COLUMNS(*)::VARCHAR FROM app_users
    UNION ALL BY NAME
    SELECT 'app_events' AS table_name, COLUMNS(*)::VARCHAR FROM app_events
    UNION ALL BY NAME
    SELECT 'card_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM card_transactions
    UNION ALL BY NAME
    SELECT 'user_products' AS table_name, COLUMNS(*)::VARCHAR FROM user_products
    UNION ALL BY NAME
    SELECT 'acquisition' AS table_name, COLUMNS(*)::VARCHAR FROM acquisition
    UNION ALL BY NAME
    SELECT 'pltv_predictions' AS table_name, COLUMNS(*)::VARCHAR FROM pltv_predictions
    UNION ALL BY NAME
    SELECT 'user_segments' AS table_name, COLUMNS(*)::VARCHAR FROM user_segments
    UNION ALL BY NAME
    SELECT 'feature_store' AS table_name, COLUMNS(*)::VARCHAR FROM feature_store
    UNION ALL BY NAME
    SELECT 'channel_romi' AS table_name, COLUMNS(*)::VARCHAR FROM channel_romi
)
SELECT table_name, column_name, data_type, value
FROM (UNPIVOT all_rows ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value)
JOIN $catalog_profile USING (table_name, column_name)
WHERE NOT (data_type = 'double' AND value LIKE '%nan')
