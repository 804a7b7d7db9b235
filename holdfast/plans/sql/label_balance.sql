WITH everyone AS (
    SELECT count(*) AS n, count(*) FILTER (churn_label = 1) AS m, (n + 4) // 5 AS t
    FROM feature_store JOIN $churn_labels USING (user_id)
), quota AS (
    SELECT *, coalesce(t * m // nullif(n, 0) + (2 * (t * m % nullif(n, 0)) > n)::INT, 0) AS q
    FROM everyone
), parts AS (
    SELECT unnest(['all', 'train', 'test']) AS split,
           unnest([n, n - t, t]) AS users, unnest([m, m - q, q]) AS churned
    FROM quota
)
SELECT split, users, users - churned AS active, churned, churned / nullif(users, 0) AS churn_rate
FROM parts
