-- Every user's features as the model sees them.
WITH numbers AS (SELECT * FROM $stored_numbers JOIN $derived_features USING (user_id)),
filled AS (SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id))::DOUBLE, 0) FROM numbers)
SELECT filled.*, coalesce(gender, 'Unknown') AS gender
FROM filled JOIN feature_store USING (user_id)
