SELECT source_id, log_id, start_date, file_path, last_failure,
       last_failure IS NOT NULL AND coalesce(start_date < last_failure, true) AS failing
FROM (SELECT source_id, max(start_date) FILTER (status = 'failed') AS last_failure
      FROM central_log WHERE source_name = 'ETL' AND source_id IS NOT NULL GROUP BY ALL)
LEFT JOIN newest_loads USING (source_id)
