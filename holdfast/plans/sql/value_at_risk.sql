SELECT 'Persuadables' AS segment, count(*) AS users,
       coalesce(sum(pltv_predicted), 0) AS total_pltv, avg(pltv_predicted) AS avg_pltv
FROM $action_segments
WHERE uplift_segment = 'Persuadables'
