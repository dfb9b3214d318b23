SELECT source_name, source_id, date_trunc('month', start_date)::DATE AS month,
       count(*) FILTER (done) AS completed, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (done AND row_counts = 0) AS empty_runs,
       coalesce(sum(row_counts) FILTER (done), 0)::BIGINT AS rows_written,
       avg(seconds) FILTER (done AND seconds >= 0) AS mean_seconds,
       max(seconds) FILTER (done AND seconds >= 0) AS max_seconds
FROM (SELECT *, status = 'process completed' AS done, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS seconds
      FROM detail_entries)
WHERE source_name IS NOT NULL AND source_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY ALL
