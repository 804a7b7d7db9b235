SELECT DISTINCT *, count(*) OVER (PARTITION BY tx_id) AS copies,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN tx_date IS NULL THEN 'no_time' ELSE 'kept' END
           AS outcome
FROM card_transactions
