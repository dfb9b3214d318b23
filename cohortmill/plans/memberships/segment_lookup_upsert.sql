-- A day's membership survives unless the address is delivered on a later day without it.
WITH lapses AS (
    SELECT tpid, eapid, segment_type_id, email_address, max(extract_date) AS lapsed_on
    FROM audiences
    JOIN (SELECT DISTINCT extract_date, tpid, eapid, email_address FROM profiles) USING (tpid, eapid, email_address)
    ANTI JOIN members USING (extract_date, tpid, eapid, segment_type_id, email_address)
    GROUP BY ALL
)
SELECT tpid, eapid, segment_type_id, email_address, min(extract_date) AS member_since, max(extract_date) AS confirmed_on
FROM members LEFT JOIN lapses USING (tpid, eapid, segment_type_id, email_address)
WHERE lapsed_on IS NULL OR extract_date > lapsed_on
GROUP BY ALL
