SELECT extract_date, tpid, eapid, traveler_id, email_address, coalesce(verdicts, []) AS verdicts
FROM active
LEFT JOIN (SELECT row_id, list(CASE WHEN outcome THEN segment_type_id ELSE 0 END ORDER BY rule_id) AS verdicts
           FROM active JOIN rules USING (tpid, eapid) JOIN outcomes USING (row_id, profile_text)
           GROUP BY row_id) USING (row_id)
