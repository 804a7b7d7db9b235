-- The leaf value that each user reaches in each tree of the saved model.
WITH users AS $filled_features,
features AS (
    UNPIVOT (SELECT * EXCLUDE (gender) FROM users)
    ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE number
), answers AS (
    SELECT *, NULL::VARCHAR AS text FROM features
    UNION ALL
    SELECT user_id, 'gender', NULL, gender FROM users
), questions AS (
    SELECT tree_id, unnest(range(len(splits))) AS level, unnest(splits, recursive := true)
    FROM model_trees
), leaves AS (
    SELECT user_id, tree_id, sum(if(number > border OR text = category, 1 << level, 0))::INT AS leaf
    FROM answers JOIN questions USING (feature)
    GROUP BY user_id, tree_id
)
SELECT user_id, tree_id, leaf_values[leaf + 1] AS output
FROM leaves JOIN model_trees USING (tree_id)
