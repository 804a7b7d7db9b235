-- Each scoring run's value at every selectable percentile.
WITH runs AS (
    SELECT run_date, list(pltv_predicted ORDER BY pltv_predicted) AS sorted, count(*) AS n
    FROM $scored_users
    GROUP BY run_date
), positions AS (
    SELECT run_date, percentile, percentile * (n - 1) AS hundredths,
           sorted[hundredths // 100 + 1] AS low, sorted[(hundredths + 99) // 100 + 1] AS high
    FROM (SELECT *, unnest(range(10, 91, 10))::INT AS percentile FROM runs)
)
SELECT run_date, percentile, low + (high - low) * (hundredths % 100) / 100 AS value_cut
FROM positions
