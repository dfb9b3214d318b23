WITH RECURSIVE sized AS (SELECT *, count(*) OVER (PARTITION BY tpid, eapid, segment_type_id) AS size FROM audiences),
alike AS (
    SELECT tpid, eapid, a.segment_type_id AS kin, b.segment_type_id AS next_kin
    FROM sized a JOIN sized b USING (tpid, eapid, email_address)
    GROUP BY tpid, eapid, kin, next_kin, a.size, b.size
    HAVING 2 * count(*) >= a.size + b.size - count(*)
),
related(tpid, eapid, segment_type_id, kin) AS (
    SELECT *, segment_type_id FROM segments
    UNION
    SELECT tpid, eapid, segment_type_id, next_kin FROM related JOIN alike USING (tpid, eapid, kin)
)
SELECT tpid, eapid, segment_type_id, coalesce(size, 0) AS members, min(kin) AS family_id, count(*) AS family_size
FROM related
LEFT JOIN (SELECT DISTINCT tpid, eapid, segment_type_id, size FROM sized) USING (tpid, eapid, segment_type_id)
GROUP BY ALL
