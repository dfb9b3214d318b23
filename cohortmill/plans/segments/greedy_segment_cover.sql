WITH RECURSIVE held AS (SELECT tpid, eapid, email_address, list(segment_type_id) AS ids FROM audiences GROUP BY ALL),
picks(tpid, eapid, picked, new_addresses) AS (
    SELECT DISTINCT tpid, eapid, []::BIGINT[], 0::BIGINT FROM held
    UNION ALL
    SELECT tpid, eapid, list_append(picked, first(id ORDER BY gain DESC, id)), max(gain)
    FROM (SELECT tpid, eapid, picked, id, count(*) AS gain
          FROM (SELECT tpid, eapid, picked, unnest(ids) AS id
                FROM picks JOIN held USING (tpid, eapid)
                WHERE len(picked) < 10 AND NOT list_has_any(ids, picked))
          GROUP BY ALL)
    GROUP BY tpid, eapid, picked
)
SELECT tpid, eapid, len(picked)::INT AS pick, picked[-1] AS segment_type_id, new_addresses,
       (sum(new_addresses) OVER (PARTITION BY tpid, eapid ORDER BY len(picked)))::BIGINT AS covered_addresses
FROM picks
WHERE len(picked) > 0
