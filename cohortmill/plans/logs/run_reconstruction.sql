WITH steps AS (
    SELECT *, count(*) FILTER (status = 'parameters are correct')
                  OVER (PARTITION BY source_id ORDER BY end_date, log_id) AS run_no
    FROM detail_entries
    WHERE source_name = 'Segments' AND source_id IS NOT NULL AND end_date IS NOT NULL
)
SELECT first(log_id ORDER BY end_date, log_id) AS first_log_id, source_id,
       first(start_date ORDER BY end_date, log_id) AS started_at, max(end_date) AS ended_at, count(*) AS entries,
       CASE first(status ORDER BY end_date, log_id) FILTER (status IN ('process completed', 'failed'))
           WHEN 'process completed' THEN 'completed' WHEN 'failed' THEN 'failed' ELSE 'stopped' END AS outcome
FROM steps
WHERE run_no > 0
GROUP BY source_id, run_no
