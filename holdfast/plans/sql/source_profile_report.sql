WITH coded (section, value) AS (
    SELECT 'event_type', event_type FROM app_events
    UNION ALL SELECT 'event_status', status FROM app_events
    UNION ALL SELECT 'tx_category', category FROM card_transactions
    UNION ALL SELECT 'tx_status', status FROM card_transactions
    UNION ALL SELECT 'terminal_type', terminal_type FROM card_transactions
    UNION ALL SELECT 'segment', segment FROM user_segments
    UNION ALL SELECT 'product_type', product_type FROM user_products
    UNION ALL SELECT 'channel', channel FROM acquisition
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, value NULLS LAST)::INT
           AS rank,
       value, count(*) AS cnt
FROM coded
GROUP BY section, value
QUALIFY rank <= 20 OR section NOT IN ('event_type', 'tx_status')
