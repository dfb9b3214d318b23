SELECT m.tpid, m.eapid, m.segment_type_id, m.extract_date AS cohort_date, d.extract_date AS later_date,
       count(*) AS cohort_members, count(l.email_address) AS retained, count(l.email_address) / count(*) AS retention
FROM members m
JOIN days d ON d.extract_date > m.extract_date
LEFT JOIN members l ON l.extract_date = d.extract_date AND l.tpid = m.tpid AND l.eapid = m.eapid
    AND l.segment_type_id = m.segment_type_id AND l.email_address = m.email_address
GROUP BY ALL
