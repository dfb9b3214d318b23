SELECT tpid, eapid, segment_type_id, email_address, count(*) AS matched_rows, max(point_balance_available) AS max_points
FROM (SELECT DISTINCT tpid, eapid, segment_type_id, email_address, row_id, point_balance_available
      FROM loyalty JOIN loyalty_hits USING (row_id) JOIN live_rules USING (tpid, eapid, loyalty_text)
      WHERE environment = 'prod' AND skipped AND email_address IS NOT NULL)
GROUP BY ALL
