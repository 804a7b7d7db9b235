WITH lookups (step, lookup) AS (
    VALUES (1, 'pltv_predictions'), (2, 'user_segments'), (3, 'acquisition')
), base AS (
    SELECT user_id, unnest([1, 2, 3]) AS step FROM feature_store JOIN $churn_labels USING (user_id)
), matches AS (
    SELECT step, count(k.user_id) AS n,
           product(greatest(count(k.user_id), 1)) OVER (PARTITION BY base.user_id ORDER BY step)
               AS copies
    FROM base
    JOIN lookups USING (step)
    LEFT JOIN $table_keys AS k ON k.user_id = base.user_id AND table_name = lookup
    GROUP BY base.user_id, step
)
SELECT step, lookup, count(n) AS base_users,
       count(*) FILTER (n > 0) AS matched_users, count(*) FILTER (n > 1) AS multiplied_users,
       coalesce(sum(copies), 0)::DECIMAL(38, 0) AS raw_rows,
       raw_rows = base_users AS guard_passes
FROM lookups LEFT JOIN matches USING (step)
GROUP BY step, lookup
