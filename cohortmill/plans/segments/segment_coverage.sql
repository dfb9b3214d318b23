SELECT extract_date, tpid, eapid, len(segment_ids)::INT AS segment_count, count(*) AS profile_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY extract_date, tpid, eapid) AS row_share,
       count(DISTINCT segment_ids) AS combinations
FROM row_sets
WHERE tpid IS NOT NULL AND eapid IS NOT NULL
GROUP BY extract_date, tpid, eapid, segment_count
