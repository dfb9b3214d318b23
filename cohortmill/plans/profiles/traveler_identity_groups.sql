WITH RECURSIVE uses AS (
    SELECT DISTINCT traveler_id,
           nullif(translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS address
    FROM (FROM traveler_profiles UNION ALL BY NAME FROM loyalty_profiles)
    WHERE traveler_id IS NOT NULL
),
links AS (SELECT traveler_id AS a, min(traveler_id) OVER (PARTITION BY address) AS b FROM uses WHERE address IS NOT NULL),
reachable(traveler_id, origin) AS (
    SELECT traveler_id, traveler_id FROM uses
    UNION
    SELECT e.b, r.origin
    FROM reachable r JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) e ON e.a = r.traveler_id
    WHERE r.origin < e.b
),
labels AS (SELECT traveler_id, min(origin) AS group_id FROM reachable GROUP BY ALL)
SELECT traveler_id, group_id, travelers, addresses
FROM labels
JOIN (SELECT group_id, count(DISTINCT traveler_id) AS travelers, count(DISTINCT address) AS addresses
      FROM labels JOIN uses USING (traveler_id) GROUP BY ALL) USING (group_id)
