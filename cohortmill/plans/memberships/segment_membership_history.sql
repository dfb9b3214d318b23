WITH periods AS (
    SELECT tpid, eapid, segment_type_id, email_address, island, min(extract_date) AS valid_from,
           max(day_no) + 1 AS day_no, count(*)::INT AS extract_days
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY tpid, eapid, segment_type_id, email_address
                                                ORDER BY day_no) AS island
          FROM members JOIN days USING (extract_date))
    GROUP BY ALL
)
SELECT tpid, eapid, segment_type_id, email_address, valid_from, extract_date AS valid_to, extract_days
FROM periods LEFT JOIN days USING (day_no)
