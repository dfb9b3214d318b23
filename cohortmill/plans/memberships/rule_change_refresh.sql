SELECT extract_date, tpid, eapid, segment_type_id, email_address, change <> 'same' AS refreshed
FROM members_by_environment JOIN rule_changes USING (tpid, eapid, segment_type_id)
WHERE environment = 'dev'
