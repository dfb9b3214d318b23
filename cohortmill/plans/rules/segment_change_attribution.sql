WITH daily_rules AS (
    SELECT day_no, tpid, eapid, segment_type_id, profile_text
    FROM (FROM days JOIN rule_edits ON effective_at <= extract_date + INTERVAL 20 HOUR AND rule_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY day_no, rule_id ORDER BY effective_at DESC, edit_id DESC) = 1)
    WHERE segment_deleted_flag = 0 AND tpid IS NOT NULL AND eapid IS NOT NULL AND segment_type_id <> 0
      AND profile_text IS NOT NULL AND NOT contains(segment_criteria, 'point_balance_available')
),
-- The three audiences, by how many days their rows and their rules lie back.
held AS (
    SELECT d.day_no + rows_back AS day_no, p.tpid, p.eapid, segment_type_id, email_address,
           bool_or(audience = 'a') AS a, bool_or(audience = 'b') AS b, bool_or(audience = 'c') AS c
    FROM active p JOIN days d USING (extract_date) JOIN outcomes o USING (row_id)
    JOIN daily_rules r ON r.tpid = p.tpid AND r.eapid = p.eapid AND r.profile_text = o.profile_text
    JOIN (VALUES ('a', 1, 1), ('b', 0, 1), ('c', 0, 0)) v(audience, rows_back, rules_back)
        ON d.day_no + rows_back = r.day_no + rules_back
    WHERE outcome AND email_address IS NOT NULL
    GROUP BY ALL
)
SELECT extract_date, tpid, eapid, segment_type_id, count(*) FILTER (a) AS members_before,
       count(*) FILTER (b AND NOT a) AS data_gained, count(*) FILTER (a AND NOT b) AS data_lost,
       count(*) FILTER (c AND NOT b) AS rule_gained, count(*) FILTER (b AND NOT c) AS rule_lost,
       count(*) FILTER (c) AS members_after
FROM (SELECT DISTINCT unnest([day_no, day_no + 1]) AS day_no, tpid, eapid, segment_type_id FROM daily_rules)
JOIN days USING (day_no) LEFT JOIN held USING (day_no, tpid, eapid, segment_type_id)
WHERE day_no > 1
GROUP BY ALL
