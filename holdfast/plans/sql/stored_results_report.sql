WITH cells AS (
    SELECT risk_pct, percentile, unnest(
        ['Persuadables', 'Sure Things', 'Sleeping Dogs', 'Lost Causes', 'Low Value Stable']
    ) AS name
    FROM (VALUES (40, 50), (55, 70)) AS settings (risk_pct, percentile)
), current_run AS (
    SELECT * FROM $segments_by_setting WHERE run_date = DATE '2026-05-12'
), figures AS (
    SELECT risk_pct, percentile AS value_percentile, name AS segment,
           count(*) FILTER (current_run.segment = name) AS users,
           users / nullif(count(user_id), 0) AS share,
           coalesce(sum(pltv_predicted) FILTER (current_run.segment = name), 0) AS total_pltv,
           avg(churn_prob) FILTER (current_run.segment = name) AS avg_churn_prob,
           max(value_cut) AS value_cut
    FROM cells LEFT JOIN current_run USING (risk_pct, percentile)
    GROUP BY risk_pct, percentile, name
)
SELECT figures.*, auc_roc, f1, precision, recall FROM figures, $score_metrics
