-- The audit trail of the loyalty job, without its times.
WITH progress AS (
    SELECT *, EXISTS (FROM campaigns c WHERE c.tpid = u.tpid AND c.eapid = u.eapid
                      AND is_statement AND launch_date = DATE '2018-02-08') AS launches,
           (SELECT count(*) FROM loyalty_lookups l WHERE l.locale = u.locale) AS lookup_rows,
           (SELECT count(*) FROM loyalty_profiles) AS member_rows
    FROM nightly_runs u WHERE process_id IS NOT NULL AND tpid IS NOT NULL
)
SELECT locale, step, 'Segments_loyalty' AS source_name, process_id AS source_id, 1 AS is_complete,
       ['traveler data imported', 'segment definition imported', 'process completed'][step] AS status,
       ' ' AS error_message, [member_rows, 0, lookup_rows][step] AS row_counts,
       ['extracts/loyalty', ' ', 'segmentLookUpLoyalty/' || nightly_folder][step] AS file_path
FROM (SELECT *, unnest(CASE WHEN launches THEN [1, 2, 3] ELSE [3] END) AS step FROM progress)
