WITH flags AS (
    SELECT bool_or(table_name = 'app_users') AS in_users,
           bool_or(table_name = 'feature_store') AS in_features,
           bool_or(table_name = 'app_events') AS in_events,
           bool_or(table_name = 'card_transactions') AS in_transactions,
           bool_or(table_name = 'pltv_predictions') AS in_predictions,
           bool_or(table_name = 'acquisition') AS in_acquisition
    FROM $table_keys
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *, users / sum(users) OVER () AS share,
       in_features AND (in_events OR in_transactions) AS in_training
FROM (SELECT *, count(*) AS users FROM flags GROUP BY ALL)
