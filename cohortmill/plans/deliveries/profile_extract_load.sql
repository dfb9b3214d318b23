SELECT extract_path,
       CASE WHEN mer_status IS DISTINCT FROM 1 THEN 'inactive'
            WHEN tpid IS NULL OR eapid IS NULL THEN 'no_tenant'
            WHEN coalesce(email_address, '') = '' THEN 'no_address'
            WHEN contains(email_address, ' ') OR len(split(email_address, '@')) <> 2
                 OR email_address NOT LIKE '_%@_%' THEN 'bad_address'
            ELSE 'accepted' END AS verdict,
       sum(copies)::BIGINT AS profile_rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM traveler_profiles GROUP BY ALL)
GROUP BY ALL
