SELECT environment, rule_id,
       CASE WHEN segment_deleted_flag IS DISTINCT FROM 0 THEN 'deleted'
            WHEN tpid IS NULL OR eapid IS NULL THEN 'no_tenant'
            WHEN coalesce(segment_type_id, 0) = 0 THEN 'no_id'
            WHEN skipped THEN 'skipped'
            WHEN profile_text IS NULL THEN 'invalid'
            ELSE 'usable' END AS verdict
FROM rule_rows
