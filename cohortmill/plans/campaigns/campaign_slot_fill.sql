WITH offered AS (
    FROM (SELECT DISTINCT tpid, eapid, launch_date, template_id, placement_type, segment_type_id FROM chains)
    JOIN days ON extract_date = launch_date
    LEFT JOIN members USING (extract_date, tpid, eapid, segment_type_id)
)
SELECT *, filled / nullif(recipients, 0) AS fill_rate
FROM (SELECT tpid, eapid, launch_date, template_id, placement_type, count(DISTINCT email_address) AS filled
      FROM offered GROUP BY ALL)
JOIN (SELECT tpid, eapid, launch_date, template_id, count(DISTINCT email_address) AS recipients
      FROM offered GROUP BY ALL) USING (tpid, eapid, launch_date, template_id)
