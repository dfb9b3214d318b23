SELECT campaign_id, max(links) AS links,
       CASE max(links) WHEN 0 THEN 'no_template' WHEN 1 THEN 'no_segment_module' WHEN 2 THEN 'no_module'
                       WHEN 3 THEN 'no_segment' ELSE if(bool_or(published), 'ready', 'unpublished') END AS verdict,
       count(DISTINCT segment_type_id) FILTER (links = 4) AS segments
FROM paths
GROUP BY campaign_id
