-- What is known about every traveler: the features, the tier and the loyalty enrolment.
SELECT traveler_id,
       greatest(max(COLUMNS(['searches_30d', 'bookings_12m', 'emails_opened_90d', 'spend_12m', 'app_user'])), 0)::DOUBLE,
       max(e_member_tier_id) AS known_tier,
       coalesce(traveler_id IN (SELECT traveler_id FROM loyalty), false) AS enrolled
FROM profiles WHERE traveler_id IS NOT NULL GROUP BY traveler_id
