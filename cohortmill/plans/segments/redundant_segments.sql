WITH sized AS (
    SELECT row_id, tpid, eapid, segment_type_id, count(*) OVER (PARTITION BY tpid, eapid, segment_type_id) AS size
    FROM matches
)
SELECT tpid, eapid, a.segment_type_id AS inner_segment, b.segment_type_id AS outer_segment,
       a.size AS inner_rows, b.size AS outer_rows, CASE WHEN a.size = b.size THEN 'equal' ELSE 'inside' END AS relation
FROM sized a JOIN sized b USING (tpid, eapid, row_id)
WHERE a.segment_type_id <> b.segment_type_id
GROUP BY tpid, eapid, inner_segment, outer_segment, a.size, b.size
HAVING count(*) = a.size
