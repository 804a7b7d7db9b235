SELECT segment, bin, (bin - 1) / 60 AS bin_low, bin / 60 AS bin_high, count(*) AS users
FROM (
    SELECT uplift_segment AS segment, least(floor(churn_prob * 60), 59)::INT + 1 AS bin
    FROM $action_segments
)
GROUP BY segment, bin
