SELECT extract_date, tpid, eapid, email_address,
       first(segment_type_id ORDER BY size, segment_type_id) AS segment_type_id,
       min(size) AS segment_members, count(*)::INT AS candidates
FROM (SELECT *, count(*) OVER (PARTITION BY extract_date, tpid, eapid, segment_type_id) AS size FROM members)
GROUP BY ALL
