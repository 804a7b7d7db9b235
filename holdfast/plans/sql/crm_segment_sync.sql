WITH entries AS (
    SELECT user_id,
           if(old_segment IN ('Sleeping Dogs', 'Low Value Stable'), NULL, old_segment)
               AS old_segment,
           if(new_segment IN ('Sleeping Dogs', 'Low Value Stable'), NULL, new_segment)
               AS new_segment
    FROM $last_two_runs
)
SELECT user_id,
       CASE WHEN old_segment IS NULL THEN 'insert' WHEN new_segment IS NULL THEN 'delete'
            ELSE 'update' END AS operation,
       old_segment, new_segment
FROM entries
WHERE old_segment IS DISTINCT FROM new_segment
