WITH counts (section, label, cnt, volume) AS (
    SELECT 'category', * FROM $category_volume
    UNION ALL SELECT 'event_type', *, NULL FROM $top_event_types
    UNION ALL SELECT 'product_type', product_type, count(*), NULL FROM user_products GROUP BY 2
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY cnt DESC, label NULLS LAST)::INT AS rank,
       label, cnt, volume
FROM counts
UNION ALL
SELECT 'age', bin, bin::VARCHAR, cnt, NULL FROM $age_histogram
