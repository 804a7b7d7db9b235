SELECT coalesce(old_segment, 'Not scored') AS old_segment,
       coalesce(new_segment, 'Not scored') AS new_segment,
       count(*) AS users, sum(pltv_predicted) AS total_pltv,
       avg(old_prob) AS avg_old_prob, avg(new_prob) AS avg_new_prob
FROM $last_two_runs
GROUP BY ALL
