WITH judged AS (
    SELECT rule_id, row_id, outcome, count(*) FILTER (outcome) OVER (PARTITION BY row_id) AS true_rules
    FROM active JOIN rules USING (tpid, eapid) JOIN outcomes USING (row_id, profile_text)
)
SELECT rule_id, segment_type_id, count(*) FILTER (outcome) AS true_rows, count(*) FILTER (NOT outcome) AS false_rows,
       count(row_id) FILTER (outcome IS NULL) AS null_rows, count(*) FILTER (outcome AND true_rules = 1) AS sole_rows
FROM rules LEFT JOIN judged USING (rule_id)
GROUP BY ALL
