SELECT user_id,
       tx_cnt_7d / nullif(tx_cnt_14d - tx_cnt_7d + 0.5, 0) AS tx_trend,
       evt_cnt_7d / nullif(evt_cnt_14d - evt_cnt_7d + 0.5, 0) AS evt_trend,
       tx_vol_7d / nullif(tx_vol_14d - tx_vol_7d + 0.5, 0) AS vol_trend,
       error_evt_7d / nullif(evt_cnt_7d + 1, 0) AS error_evt_rate,
       failed_tx_7d / nullif(tx_cnt_7d + 1, 0) AS failed_tx_rate,
       completed_evt_7d / nullif(evt_cnt_7d + 1, 0) AS completed_evt_rate,
       purchase_7d / nullif(p2p_7d + atm_7d + purchase_7d + 1, 0) AS digital_ratio,
       try_cast(has_flights_7d + has_tickets_7d + has_groceries_7d + has_media_7d AS INT)
           AS product_depth,
       if(regexp_full_match(acq_channel, 'affiliate_[1-9]'), 1, 0) AS is_paid_channel
FROM $stored_numbers LEFT JOIN $first_channel_per_user USING (user_id)
