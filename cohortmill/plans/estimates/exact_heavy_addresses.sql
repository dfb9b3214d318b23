SELECT email_address, count(*) AS profile_rows FROM traveler_profiles WHERE email_address IS NOT NULL GROUP BY ALL
HAVING 1000 * count(*) >= (SELECT count(email_address) FROM traveler_profiles)
