SELECT user_id, registration_date, features.* EXCLUDE (anchor, user_id)
FROM app_users JOIN $anchored_features AS features USING (user_id)
WHERE anchor = 'registration'
