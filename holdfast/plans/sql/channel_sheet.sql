-- Marketing's sheet with NaN as null.
SELECT channel, users, if(isnan(avg_pltv), NULL, avg_pltv) AS avg_pltv,
       if(isnan(cac_kzt), NULL, cac_kzt) AS cac_kzt
FROM channel_romi
