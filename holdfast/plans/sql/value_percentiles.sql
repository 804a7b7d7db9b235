SELECT percentile, value_cut, count(*) FILTER (pltv_predicted >= value_cut) AS high_value_users
FROM $value_cuts JOIN $scored_users USING (run_date)
WHERE run_date = DATE '2026-05-12'
GROUP BY percentile, value_cut
