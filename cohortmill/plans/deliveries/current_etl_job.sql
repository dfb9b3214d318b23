FROM current_jobs
