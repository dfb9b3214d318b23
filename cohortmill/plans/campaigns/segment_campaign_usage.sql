WITH used AS (
    SELECT tpid, eapid, segment_type_id, count(campaign_id) AS mailings, min(launch_date) AS first_launch,
           max(launch_date) AS last_launch
    FROM (SELECT DISTINCT tpid, eapid, segment_type_id FROM segment_definition
          WHERE segment_deleted_flag = 0 AND tpid + eapid + segment_type_id IS NOT NULL)
    LEFT JOIN reached USING (tpid, eapid, segment_type_id)
    GROUP BY ALL
)
SELECT tpid, eapid, segment_type_id, mailings AS campaigns, first_launch, last_launch,
       if(computed, if(mailings > 0, 'in_use', 'unused'), if(mailings > 0, 'not_computed', 'idle')) AS state
FROM used LEFT JOIN (SELECT *, true AS computed FROM segments) USING (tpid, eapid, segment_type_id)
