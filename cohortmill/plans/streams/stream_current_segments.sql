WITH newest AS (
    FROM profiles WHERE tpid + eapid + traveler_id IS NOT NULL
    QUALIFY updated_at IS NOT DISTINCT FROM max(updated_at) OVER (PARTITION BY tpid, eapid, traveler_id)
)
SELECT n.tpid, n.eapid, n.traveler_id, n.updated_at, count(s.row_id) = count(*) AS active,
       if(count(s.row_id) = count(*), list_sort(list_distinct(flatten(list(s.segment_ids)))), []) AS segment_ids
FROM newest n LEFT JOIN row_sets s USING (row_id)
GROUP BY ALL
