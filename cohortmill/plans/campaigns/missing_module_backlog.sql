SELECT c.tpid, c.eapid, c.locale, s.module_type_id, t.placement_type, t.channel,
       count(DISTINCT campaign_id) AS campaigns, min(launch_date) AS first_launch, max(launch_date) AS last_launch,
       list(DISTINCT s.segment_type_id ORDER BY s.segment_type_id) AS segment_ids
FROM campaigns c
JOIN template_definition t ON t.template_id = c.template_id AND t.template_deleted_flag = 0
JOIN segment_module s ON s.segment_module_map_id = t.segment_module_map_id AND s.seg_mod_deleted_flag = 0
JOIN segment_definition r ON r.tpid = c.tpid AND r.eapid = c.eapid
    AND r.segment_type_id = s.segment_type_id AND r.segment_deleted_flag = 0
LEFT JOIN module_definition m ON m.locale = c.locale AND m.tpid = c.tpid AND m.eapid = c.eapid
    AND m.placement_type = t.placement_type AND m.channel = t.channel AND m.module_type_id = s.module_type_id
WHERE published AND m.id IS NULL
  AND c.locale IS NOT NULL AND s.module_type_id IS NOT NULL AND t.placement_type IS NOT NULL AND t.channel IS NOT NULL
GROUP BY ALL
