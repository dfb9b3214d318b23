-- The audit trail of the main job, without its times.
WITH progress AS (
    SELECT *, CASE WHEN process_id IS NULL THEN 1 WHEN profile_rows IS NULL THEN 2 END AS failed_step,
           (SELECT count(*) FROM nightly_lookups l WHERE l.locale = u.locale) AS lookup_rows
    FROM nightly_runs u
),
steps AS (
    SELECT *, step IS DISTINCT FROM failed_step AS passed
    FROM (SELECT *, unnest(generate_series(1, coalesce(failed_step, 4))) AS step FROM progress)
)
SELECT locale, step, 'Segments' AS source_name, process_id AS source_id, passed::INT AS is_complete,
       CASE WHEN NOT passed THEN 'failed'
            ELSE ['parameters are correct', 'traveler data imported', 'segment definition imported',
                  'process completed'][step] END AS status,
       CASE WHEN passed THEN ' '
            ELSE ['parameters are improper', 'current traveler data was not present'][step] END AS error_message,
       coalesce([0, active_rows, 0, lookup_rows][step], 0) AS row_counts,
       coalesce([NULL, extract_path, NULL, 'segmentLookUp/' || nightly_folder][step], ' ') AS file_path
FROM steps
