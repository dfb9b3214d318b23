WITH sized AS (SELECT *, count(*) OVER (PARTITION BY extract_date, tpid, eapid, segment_type_id) AS size FROM members)
SELECT extract_date, tpid, eapid, a.segment_type_id AS segment_a, b.segment_type_id AS segment_b,
       a.size AS members_a, b.size AS members_b, count(*) AS common,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (extract_date, tpid, eapid, email_address)
WHERE a.segment_type_id < b.segment_type_id
GROUP BY extract_date, tpid, eapid, segment_a, segment_b, a.size, b.size
