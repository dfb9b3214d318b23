WITH attempts AS (
    SELECT *, count(*) FILTER (is_complete = 1) OVER in_order AS good_so_far, lead(start_date) OVER in_order AS next_start
    FROM central_entries
    WHERE source_name = 'ETL' AND source_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_id ORDER BY start_date, log_id)
)
SELECT source_id, first(log_id ORDER BY start_date, log_id) AS first_log_id, min(start_date) AS began_at,
       count(*) AS attempts, last(next_start ORDER BY start_date, log_id) AS recovered_at
FROM attempts
WHERE is_complete IS DISTINCT FROM 1
GROUP BY source_id, good_so_far
