-- The first day's active rows, and whether their traveler goes on to book.
WITH first_day AS (SELECT min(extract_date) FROM days)
SELECT *, traveler_id IN (SELECT traveler_id FROM profiles WHERE traveler_id IS NOT NULL
                          AND extract_date > (FROM first_day) AND last_booking_date >= (FROM first_day)) AS positive
FROM active
WHERE extract_date = (FROM first_day) AND tpid IS NOT NULL AND eapid IS NOT NULL AND traveler_id IS NOT NULL
