SELECT 'app_events' AS table_name, 'event_timestamp' AS column_name,
       min(event_timestamp) AS earliest, max(event_timestamp) AS latest
FROM app_events
UNION ALL
SELECT 'card_transactions', 'tx_date', min(tx_date), max(tx_date) FROM card_transactions
UNION ALL
SELECT 'user_products', 'purchase_date', min(purchase_date), max(purchase_date) FROM user_products
UNION ALL
SELECT 'app_users', 'registration_date', min(registration_date), max(registration_date)
FROM app_users
