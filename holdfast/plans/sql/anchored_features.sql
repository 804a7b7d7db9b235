-- The feature table of every registered user at every cut-off and at their registration.
WITH users AS (
    SELECT user_id, age, gender, (DATE '2026-02-22' + 7 * unnest(range(8))::INT)::VARCHAR AS anchor
    FROM app_users
    UNION ALL
    SELECT user_id, age, gender, 'registration' FROM app_users WHERE registration_date IS NOT NULL
)
SELECT anchor, user_id,
       coalesce(COLUMNS(t.* EXCLUDE (anchor, user_id, large_p2p_7d, elite_p2p_7d,
                                     proxy_ltv_90d)), 0),
       coalesce(COLUMNS(e.* EXCLUDE (anchor, user_id)), 0),
       coalesce(COLUMNS(p.* EXCLUDE (anchor, user_id)), 0),
       coalesce(COLUMNS(['large_p2p_7d', 'elite_p2p_7d', 'proxy_ltv_90d']), 0),
       age, gender
FROM users
LEFT JOIN $anchored_transaction_features AS t USING (anchor, user_id)
LEFT JOIN $anchored_event_features AS e USING (anchor, user_id)
LEFT JOIN $anchored_product_features AS p USING (anchor, user_id)
