SELECT rank() OVER (ORDER BY romi_pct DESC NULLS LAST)::INT AS rank, *
FROM (
    SELECT *, if(cac_kzt > 0, (coalesce(avg_pltv, 0) - cac_kzt) / cac_kzt * 100, NULL) AS romi_pct
    FROM $channel_sheet
    WHERE length(channel) > 0
)
