SELECT r.rule_id, p.tpid, p.eapid, r.tpid = p.tpid AND r.eapid = p.eapid AS own_rule,
       count(*) FILTER (outcome) AS matched_rows, count(*) FILTER (outcome) / count(*) AS matched_share
FROM active p JOIN outcomes USING (row_id) JOIN rules r USING (profile_text)
WHERE p.tpid IS NOT NULL AND p.eapid IS NOT NULL
GROUP BY ALL
