SELECT campaign_id, launch_date, count(DISTINCT segment_type_id) AS segments, count(DISTINCT email_address) AS recipients
FROM reached JOIN days ON extract_date = launch_date
LEFT JOIN members USING (extract_date, tpid, eapid, segment_type_id)
GROUP BY ALL
