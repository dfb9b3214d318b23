SELECT p.extract_path, p.email_address, count(*) AS profile_rows, count(s.row_id) AS active_rows,
       count(DISTINCT p.traveler_id) AS travelers, count(DISTINCT s.segment_ids) AS segment_sets
FROM profiles p LEFT JOIN row_sets s USING (row_id)
WHERE p.email_address IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
