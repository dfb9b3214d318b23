SELECT tpid, eapid, template_id, placement_type, email_address,
       list(DISTINCT module_type_id ORDER BY module_type_id) AS module_type_ids,
       list(DISTINCT segment_type_id ORDER BY segment_type_id) AS segment_ids
FROM chains JOIN loyalty_members USING (tpid, eapid, segment_type_id)
WHERE is_statement AND launch_date = DATE '2018-02-08'
GROUP BY ALL
