SELECT campaign_id, segment_type_id, tpid, eapid, launch_date, count(DISTINCT placement_type) AS placements,
       count(DISTINCT module_type_id) AS modules
FROM chains
GROUP BY ALL
