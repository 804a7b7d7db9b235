WITH offers AS (
    SELECT user_id, row_number() OVER (ORDER BY pltv_predicted DESC, user_id) AS priority,
           pltv_predicted, if(tx_vol_14d > 0, ceil(tx_vol_14d / 20), 0)::BIGINT AS offer_cost
    FROM $action_segments JOIN $stored_numbers USING (user_id)
    WHERE uplift_segment = 'Persuadables'
)
SELECT *, sum(offer_cost) OVER (ORDER BY priority)::BIGINT AS running_cost,
       2 * running_cost <= sum(offer_cost) OVER () AS funded
FROM offers
