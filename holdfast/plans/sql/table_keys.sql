-- The user and the intended key of every row of the per-user tables and the logs.
SELECT 'app_users' AS table_name, user_id, user_id AS key FROM app_users
UNION ALL SELECT 'feature_store', user_id, user_id FROM feature_store
UNION ALL SELECT 'acquisition', user_id, user_id FROM acquisition
UNION ALL SELECT 'pltv_predictions', user_id, user_id FROM pltv_predictions
UNION ALL SELECT 'user_segments', user_id, user_id FROM user_segments
UNION ALL SELECT 'app_events', user_id, event_id FROM app_events
UNION ALL SELECT 'card_transactions', user_id, tx_id FROM card_transactions
