SELECT DISTINCT launch_date, rule_id, tpid, eapid, segment_type_id, segment_criteria, skipped
FROM reached JOIN rule_rows USING (tpid, eapid, segment_type_id)
WHERE is_statement AND launch_date IS NOT NULL AND environment = 'prod' AND segment_deleted_flag = 0
