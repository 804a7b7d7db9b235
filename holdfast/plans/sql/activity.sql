-- Every row of either log.
SELECT user_id, event_timestamp AS active_at, event_timestamp::DATE AS day, load_date,
       true AS is_event, event_id AS id, status, NULL::DECIMAL(18, 2) AS amount
FROM app_events
UNION ALL
SELECT user_id, tx_date, tx_date::DATE, load_date, false, tx_id, status, amount
FROM card_transactions
