WITH sides AS (
    SELECT tpid, eapid, segment_type_id, email_address,
           bool_or(environment = 'prod') AS was_in, bool_or(environment = 'dev') AS is_in
    FROM members_by_environment GROUP BY ALL
)
SELECT tpid, eapid, segment_type_id, change,
       count(*) FILTER (was_in) AS members_before, count(*) FILTER (is_in) AS members_after,
       count(*) FILTER (is_in AND NOT was_in) AS gained, count(*) FILTER (was_in AND NOT is_in) AS lost
FROM rule_changes LEFT JOIN sides USING (tpid, eapid, segment_type_id)
GROUP BY ALL
