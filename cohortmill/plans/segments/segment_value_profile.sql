WITH figures AS (
    SELECT extract_date, tpid, eapid, segment_type_id, count(*) AS matched_rows, sum(bookings_12m)::BIGINT AS bookings,
           sum(spend_12m)::DECIMAL(22, 2) AS spend, avg(spend_12m) AS mean_spend
    FROM matches GROUP BY ALL
),
tenants AS (SELECT extract_date, tpid, eapid, avg(spend_12m) AS tenant_mean_spend FROM active GROUP BY ALL),
favourites AS (
    SELECT extract_date, tpid, eapid, segment_type_id, first(name ORDER BY n DESC, name) AS top_destination
    FROM (SELECT extract_date, tpid, eapid, segment_type_id, last_search_destination AS name, count(*) AS n
          FROM matches WHERE last_search_destination IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
FROM figures
JOIN tenants USING (extract_date, tpid, eapid)
LEFT JOIN favourites USING (extract_date, tpid, eapid, segment_type_id)
