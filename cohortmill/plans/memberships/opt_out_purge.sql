WITH folded AS (
    SELECT email_address, extract_date, mer_status,
           translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM traveler_profiles
),
opted_out AS (
    SELECT address
    FROM (FROM folded QUALIFY extract_date = max(extract_date) OVER (PARTITION BY address))
    GROUP BY ALL
    HAVING count(*) FILTER (mer_status = 0) > 0 AND count(*) FILTER (mer_status = 1) = 0
)
FROM members ANTI JOIN (FROM folded SEMI JOIN opted_out USING (address)) USING (email_address)
