WITH actions AS (
    SELECT locale, 'segmentLookUp/' || nightly_folder AS output_folder,
           CASE WHEN output_folder IN (SELECT file_path FROM central_log
                                       WHERE source_name = 'Segments' AND is_complete = 1) THEN 'skipped'
                WHEN process_id IS NULL OR profile_rows IS NULL THEN 'failed'
                ELSE 'written' END AS action
    FROM nightly_runs
)
SELECT locale, output_folder, action, CASE WHEN action = 'written' THEN coalesce(lookup_rows, 0) END AS rows_written
FROM actions
LEFT JOIN (SELECT locale, count(*) AS lookup_rows FROM nightly_lookups GROUP BY ALL) USING (locale)
