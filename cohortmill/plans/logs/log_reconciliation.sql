WITH sides AS (
    SELECT source_name, source_id, start_date, file_path,
           count(*) FILTER (detail) AS detail_rows, count(*) FILTER (NOT detail) AS central_rows,
           max(row_counts) FILTER (detail) AS detail_count, max(row_counts) FILTER (NOT detail) AS central_count
    FROM (SELECT true AS detail, * FROM process_details_log UNION ALL SELECT false, * FROM central_log)
    WHERE status = 'process completed'
    GROUP BY ALL
)
SELECT source_name, source_id, start_date, file_path,
       CASE WHEN central_rows = 0 THEN 'missing_central' WHEN detail_rows = 0 THEN 'missing_detail'
            WHEN detail_count IS DISTINCT FROM central_count THEN 'count_differs'
            WHEN detail_rows + central_rows > 2 THEN 'repeated' END AS finding,
       detail_rows, central_rows, detail_count, central_count
FROM sides
WHERE finding IS NOT NULL
