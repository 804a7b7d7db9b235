SELECT anchor, user_id, count(*) AS products_7d,
       max(if(product_type = 'flights', 1, 0)) AS has_flights_7d,
       max(if(product_type = 'tickets', 1, 0)) AS has_tickets_7d,
       max(if(product_type = 'groceries', 1, 0)) AS has_groceries_7d,
       max(if(product_type = 'media', 1, 0)) AS has_media_7d
FROM user_products JOIN $feature_anchors USING (user_id)
WHERE direction * (purchase_date::DATE - first_day) BETWEEN 0 AND 6
GROUP BY anchor, user_id
