SELECT tpid, eapid, segment_type_id, updated_at::DATE AS update_date,
       count(DISTINCT (traveler_id, updated_at)) AS versions, max(updated_at) AS last_update
FROM matches
WHERE traveler_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
