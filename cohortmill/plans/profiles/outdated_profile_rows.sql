WITH delivered AS (
    SELECT extract_date, extract_path, traveler_id, updated_at, count(*) AS profile_rows FROM active GROUP BY ALL
),
newest AS (
    SELECT d.*, p.updated_at AS newest_update, p.mer_status
    FROM delivered d
    JOIN profiles p ON p.traveler_id = d.traveler_id AND p.extract_date <= d.extract_date AND p.updated_at > d.updated_at
    QUALIFY rank() OVER (PARTITION BY d ORDER BY p.updated_at DESC) = 1
)
SELECT * EXCLUDE (mer_status), count(*) FILTER (mer_status = 0) > 0 AS opted_out FROM newest GROUP BY ALL
