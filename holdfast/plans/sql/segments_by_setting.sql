-- Every scored user's segment under every selectable pair of thresholds.
SELECT *,
       CASE
           WHEN friction AND churn_prob > risk_pct / 100 THEN 'Sleeping Dogs'
           WHEN churn_prob >= risk_pct / 100
               THEN if(pltv_predicted >= value_cut, 'Persuadables', 'Lost Causes')
           ELSE if(pltv_predicted >= value_cut, 'Sure Things', 'Low Value Stable')
       END AS segment
FROM $scored_users
JOIN (SELECT *, unnest(range(10, 91, 5))::INT AS risk_pct FROM $value_cuts) USING (run_date)
