WITH addresses AS (
    SELECT extract_date, tpid, eapid, email_address, count(*) AS profile_rows
    FROM active WHERE tpid IS NOT NULL AND eapid IS NOT NULL AND email_address IS NOT NULL
    GROUP BY ALL
),
held AS (SELECT extract_date, tpid, eapid, email_address, segment_type_id AS id, count(*) AS n FROM matches GROUP BY ALL)
SELECT extract_date, tpid, eapid, email_address, profile_rows,
       coalesce(list(id ORDER BY id) FILTER (n > 0), []) AS segment_ids,
       coalesce(list(id ORDER BY id) FILTER (n = profile_rows), []) AS common_ids
FROM addresses LEFT JOIN held USING (extract_date, tpid, eapid, email_address)
GROUP BY ALL
