WITH staged AS (
    SELECT churn_label, row_number() OVER so_far AS round, sum(output) OVER so_far AS log_odds
    FROM $tree_outputs JOIN $churn_labels USING (user_id)
    WINDOW so_far AS (PARTITION BY user_id ORDER BY tree_id)
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM staged
    WINDOW by_score AS (PARTITION BY round ORDER BY log_odds)
), curve AS (
    SELECT round, sum(churn_label) AS churned,
           (sum(mid_rank * churn_label) - churned * (churned + 1) / 2)
               / nullif(churned * (count(*) - churned), 0) AS auc_roc
    FROM ranked
    GROUP BY round
), progress AS (
    SELECT *, arg_min(round, [-auc_roc, round]) OVER (ORDER BY round) AS best
    FROM curve
    WHERE auc_roc IS NOT NULL
), until_stop AS (
    SELECT * FROM progress WHERE round <= ALL (SELECT round FROM progress WHERE round - best >= 50)
)
SELECT round::INT AS round, auc_roc, round = max(best) OVER () AS is_best FROM until_stop
