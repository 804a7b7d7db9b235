WITH policy (segment, action, channel, timing, budget_priority) AS (
    VALUES ('Persuadables', 'Offer 5-10% cashback or a bonus', 'Push + In-App',
            'Day 14 after last activity', 'HIGH'),
           ('Sure Things', 'Upsell other products', 'In-App only', 'Anytime', 'LOW'),
           ('Sleeping Dogs', 'Do not contact', 'None', 'N/A', 'ZERO'),
           ('Lost Causes', 'Send an exit survey only', 'Email', 'Day 45+', 'MINIMAL')
)
SELECT segment, count(user_id) AS users, action, channel, timing, budget_priority
FROM policy LEFT JOIN $action_segments ON uplift_segment = segment
GROUP BY ALL
