WITH cells AS (
    FROM (SELECT row_id, tpid, eapid, unnest(list_distinct(split(test_keys, '#'))) AS cell FROM active)
    WHERE cell NOT IN ('', '0')
)
SELECT tpid, eapid, segment_type_id, cell, cell_rows, cell_rows / segment_rows AS segment_share,
       tenant_cell_rows / tenant_rows AS tenant_share
FROM (SELECT tpid, eapid, segment_type_id, cell, count(*) AS cell_rows
      FROM matches JOIN cells USING (row_id, tpid, eapid) GROUP BY ALL)
JOIN (SELECT tpid, eapid, segment_type_id, count(*) AS segment_rows FROM matches GROUP BY ALL)
    USING (tpid, eapid, segment_type_id)
JOIN (SELECT tpid, eapid, cell, count(*) AS tenant_cell_rows FROM cells GROUP BY ALL) USING (tpid, eapid, cell)
JOIN (SELECT tpid, eapid, count(*) AS tenant_rows FROM active GROUP BY ALL) USING (tpid, eapid)
