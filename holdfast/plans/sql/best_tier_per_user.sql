SELECT user_id, segment
FROM user_segments
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY list_position(['VIP', 'Medium'], segment) NULLS LAST, segment NULLS LAST
)
