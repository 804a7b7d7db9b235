SELECT user_id, max(pltv_predicted) FILTER (NOT isnan(pltv_predicted)) AS pltv_predicted
FROM pltv_predictions
WHERE user_id IS NOT NULL
GROUP BY user_id
