-- A set keeps the list of its rows, and grows by one larger id at a time while it stays frequent.
WITH RECURSIVE tenants AS (SELECT tpid, eapid, count(*) AS tenant_rows FROM active GROUP BY ALL),
singles AS (SELECT tpid, eapid, segment_type_id AS id, list(row_id) AS id_rows FROM matches GROUP BY ALL),
frequent(tpid, eapid, tenant_rows, ids, set_rows) AS (
    SELECT tpid, eapid, tenant_rows, [id], id_rows FROM singles JOIN tenants USING (tpid, eapid)
    UNION ALL
    FROM (SELECT tpid, eapid, tenant_rows, list_append(ids, id), list_intersect(set_rows, id_rows) AS common
          FROM frequent JOIN singles USING (tpid, eapid) WHERE id > ids[-1] AND len(ids) < 5)
    WHERE len(common) >= 20 AND 20 * len(common) >= tenant_rows
)
SELECT tpid, eapid, array_to_string(ids, '#') AS segment_set, len(ids)::INT AS set_size, len(set_rows) AS matched_rows,
       len(set_rows) / tenant_rows AS support
FROM frequent
WHERE len(ids) > 1
