SELECT log_id, source_id, start_date, row_counts, median(row_counts::DOUBLE) OVER recent AS usual_rows,
       CASE WHEN row_counts < usual_rows / 2 THEN 'low' WHEN row_counts > usual_rows * 2 THEN 'high' END AS finding
FROM central_entries
WHERE source_name = 'ETL' AND is_complete = 1 AND source_id IS NOT NULL AND start_date IS NOT NULL
    AND row_counts IS NOT NULL
WINDOW recent AS (PARTITION BY source_id ORDER BY start_date, log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND finding IS NOT NULL
