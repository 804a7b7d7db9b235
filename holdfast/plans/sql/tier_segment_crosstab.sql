WITH tiers AS (
    SELECT user_id,
           CASE
               WHEN bool_or(segment = 'VIP') THEN 'VIP'
               WHEN bool_or(segment = 'Medium') THEN 'Medium'
               ELSE 'Other'
           END AS known_tier
    FROM user_segments
    GROUP BY user_id
)
SELECT *, users / sum(users) OVER (PARTITION BY tier) AS tier_share
FROM (
    SELECT coalesce(known_tier, 'No tier') AS tier, uplift_segment,
           count(*) AS users, sum(pltv_predicted) AS total_pltv
    FROM $action_segments LEFT JOIN tiers USING (user_id)
    GROUP BY ALL
)
