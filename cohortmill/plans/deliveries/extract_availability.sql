SELECT locale, input_day, job_id, log_id, extract_path AS input_folder,
       coalesce(profile_rows, 0) AS profile_rows, coalesce(active_rows, 0) AS active_rows,
       CASE WHEN job_id IS NULL THEN 'no_job' WHEN log_id IS NULL THEN 'no_load'
            WHEN runs.profile_rows IS NULL THEN 'no_folder' WHEN runs.active_rows = 0 THEN 'no_active_rows'
            ELSE 'ready' END AS state
FROM runs
WHERE input_day IN (SELECT extract_date FROM days)
