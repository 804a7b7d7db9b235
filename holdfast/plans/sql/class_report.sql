WITH counts AS (
    SELECT unnest(['Active', 'Churned']) AS name, unnest([tn, tp]) AS hits,
           unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
    FROM $threshold_sweep
    WHERE risk_pct = 50
), classes AS (
    SELECT *, hits / greatest(predicted, 1) AS precision, hits / greatest(support, 1) AS recall,
           2 * hits / greatest(predicted + support, 1) AS f1,
           support / greatest(sum(support) OVER (), 1) AS share
    FROM counts
)
SELECT name, precision, recall, f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(precision * share), sum(recall * share), sum(f1 * share),
       sum(support)::BIGINT
FROM classes
