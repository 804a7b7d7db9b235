WITH acquired AS (
    SELECT coalesce(acq_channel, 'organic') AS channel, count(*) AS users,
           avg(pltv_predicted) AS avg_pltv
    FROM $first_channel_per_user LEFT JOIN $max_value_per_user USING (user_id)
    GROUP BY channel
), costs AS (
    SELECT channel, max(cac_kzt) AS cac_kzt FROM $channel_sheet GROUP BY channel
)
SELECT *, avg_pltv - cac_kzt AS net_value_per_user,
       if(cac_kzt > 0, (coalesce(avg_pltv, 0) - cac_kzt) / cac_kzt * 100, NULL) AS romi_pct
FROM acquired LEFT JOIN costs USING (channel)
