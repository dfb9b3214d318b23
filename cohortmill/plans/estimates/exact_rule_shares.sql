SELECT rule_id, segment_type_id, count(*) AS active_rows, count(*) FILTER (outcome) / count(*) AS matched_share
FROM active JOIN usable_rules USING (tpid, eapid) JOIN outcomes USING (row_id, profile_text)
WHERE environment = 'dev' GROUP BY ALL
