-- The first day's active travelers, the mails they had opened by then, and whether they opt out later.
WITH first_day AS (SELECT min(extract_date) FROM days)
SELECT traveler_id, greatest(max(emails_opened_90d), 0) AS emails_opened_90d,
       coalesce(traveler_id IN (SELECT traveler_id FROM profiles
                                WHERE mer_status = 0 AND extract_date > (FROM first_day)), false) AS opted_out
FROM active WHERE traveler_id IS NOT NULL AND extract_date = (FROM first_day) GROUP BY traveler_id
