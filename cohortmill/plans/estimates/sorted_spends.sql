SELECT tpid, eapid, segment_type_id, list(spend_12m ORDER BY spend_12m) AS spends
FROM matches WHERE spend_12m IS NOT NULL GROUP BY ALL
