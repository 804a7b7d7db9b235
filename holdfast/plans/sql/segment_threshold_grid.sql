WITH settings AS (
    SELECT range::INT AS risk_pct, unnest(range(10, 91, 10))::INT AS percentile
    FROM range(10, 91, 5)
), grid AS (
    SELECT *, unnest(['Persuadables', 'Sure Things', 'Sleeping Dogs', 'Lost Causes',
                      'Low Value Stable']) AS segment
    FROM settings
), members AS (
    SELECT * FROM $segments_by_setting WHERE run_date = DATE '2026-05-12'
)
SELECT risk_pct, percentile AS value_percentile, segment, count(user_id) AS users,
       coalesce(sum(pltv_predicted), 0) AS total_pltv
FROM grid LEFT JOIN members USING (risk_pct, percentile, segment)
GROUP BY risk_pct, percentile, segment
