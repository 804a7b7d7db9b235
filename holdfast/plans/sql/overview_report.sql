SELECT count(*) AS total,
       count(*) FILTER (uplift_segment = 'Persuadables') AS persuadables,
       count(*) FILTER (uplift_segment = 'Sure Things') AS sure_things,
       count(*) FILTER (uplift_segment = 'Sleeping Dogs') AS sleeping_dogs,
       total - persuadables - sure_things - sleeping_dogs AS lost,
       persuadables / nullif(total, 0) AS persuadables_share,
       sure_things / nullif(total, 0) AS sure_things_share,
       sleeping_dogs / nullif(total, 0) AS sleeping_dogs_share,
       avg(churn_prob) AS avg_churn_prob, max(value_cut) AS value_cut
FROM $action_segments
