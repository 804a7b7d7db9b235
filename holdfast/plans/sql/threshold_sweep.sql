WITH decisions AS (
    SELECT risk_pct, churn_prob >= risk_pct / 100 AS flagged, churn_label = 1 AS churned
    FROM (SELECT *, unnest(range(10, 91, 5)) AS risk_pct FROM $labelled_scores)
)
SELECT range::INT AS risk_pct,
       count(*) FILTER (flagged AND churned) AS tp,
       count(*) FILTER (flagged AND NOT churned) AS fp,
       count(*) FILTER (NOT flagged AND churned) AS fn,
       count(*) FILTER (NOT flagged AND NOT churned) AS tn,
       tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM range(10, 91, 5) LEFT JOIN decisions ON range = decisions.risk_pct
GROUP BY range
