WITH folded AS (
    SELECT translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded_address,
           extract_date, mer_status
    FROM (FROM traveler_profiles UNION ALL BY NAME FROM loyalty_profiles)
    WHERE email_address IS NOT NULL
),
seen AS (
    SELECT folded_address, max(extract_date) AS last_seen, count(*) FILTER (extract_date IS NULL) AS loyalty_rows
    FROM folded GROUP BY ALL
)
SELECT folded_address, CASE WHEN last_seen IS NULL THEN 'unknown' ELSE 'not_active' END AS conflict, last_seen,
       loyalty_rows
FROM seen
WHERE loyalty_rows > 0 AND NOT EXISTS (
    FROM folded f WHERE f.folded_address = seen.folded_address AND f.extract_date = last_seen AND f.mer_status = 1)
