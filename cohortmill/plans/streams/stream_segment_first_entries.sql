-- With all files in one batch, or arriving day by day, the trigger is the earliest day of membership.
SELECT tpid, eapid, segment_type_id, email_address, min(extract_date) AS seen_on FROM members GROUP BY ALL
