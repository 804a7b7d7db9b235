WITH offers AS (
    SELECT user_id, pltv_predicted,
           unnest(['flights', 'tickets', 'groceries', 'media']) AS product_type
    FROM $action_segments
    WHERE uplift_segment = 'Sure Things'
)
SELECT user_id, product_type, 4 - count(*) OVER (PARTITION BY user_id)::INT AS products_held,
       pltv_predicted
FROM offers ANTI JOIN user_products USING (user_id, product_type)
