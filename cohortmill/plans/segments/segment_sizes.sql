WITH sizes AS (
    SELECT extract_date, tpid, eapid, segment_type_id, count(row_id) AS matched_rows,
           count(DISTINCT email_address) AS size
    FROM (FROM segments, days) LEFT JOIN matches USING (extract_date, tpid, eapid, segment_type_id)
    GROUP BY ALL
),
tenants AS (SELECT extract_date, tpid, eapid, count(DISTINCT email_address) AS addresses FROM active GROUP BY ALL)
SELECT extract_date, tpid, eapid, segment_type_id, matched_rows, size AS members,
       size / nullif(addresses, 0) AS member_share,
       lag(size) OVER (PARTITION BY tpid, eapid, segment_type_id ORDER BY extract_date) AS previous_members,
       coalesce(abs(size - previous_members) >= 5 AND abs(size - previous_members) > previous_members / 5, false) AS swing
FROM sizes LEFT JOIN tenants USING (extract_date, tpid, eapid)
