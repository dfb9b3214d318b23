SELECT traveler_id, updated_at, extract_date, mer_status, email_address, e_member_tier_id, spend_12m,
       min(extract_date) OVER traveler AS first_seen, max(extract_date) OVER traveler AS last_seen
FROM traveler_profiles
WHERE traveler_id IS NOT NULL
WINDOW traveler AS (PARTITION BY traveler_id)
QUALIFY row_number() OVER (traveler ORDER BY updated_at DESC NULLS LAST, extract_date DESC, mer_status DESC NULLS LAST,
    email_address DESC NULLS LAST, e_member_tier_id DESC NULLS LAST, spend_12m DESC NULLS LAST) = 1
