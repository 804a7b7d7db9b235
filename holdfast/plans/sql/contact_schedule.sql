WITH policy (segment, channel, wait) AS (
    VALUES ('Persuadables', 'Push + In-App', 14), ('Lost Causes', 'Email', 45),
           ('Sure Things', 'In-App only', NULL)
)
SELECT user_id, segment, pltv_predicted, last_active, channel,
       coalesce(last_active + wait, DATE '2026-05-12') AS contact_date,
       contact_date <= DATE '2026-05-12' AS is_due
FROM $action_segments JOIN $churn_labels USING (user_id) JOIN policy ON uplift_segment = segment
WHERE last_active IS NOT NULL
