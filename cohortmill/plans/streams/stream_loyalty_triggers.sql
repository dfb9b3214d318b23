SELECT tpid, eapid, launch_date, count(DISTINCT campaign_id) AS campaigns,
       list(DISTINCT segment_type_id ORDER BY segment_type_id) AS segment_ids
FROM reached
WHERE is_statement AND launch_date IS NOT NULL
GROUP BY ALL
