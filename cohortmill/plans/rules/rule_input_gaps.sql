WITH words AS (
    SELECT tpid, eapid, segment_type_id,
           unnest(regexp_extract_all(lower(regexp_replace(predicate, '''[^'']*''', ' ', 'g')), '\w+')) AS column_name
    FROM rules
),
cells AS (
    UNPIVOT (SELECT extract_date AS input_day, tpid AS owner_tpid, eapid AS owner_eapid,
                    COLUMNS(* EXCLUDE (row_id, extract_date, extract_path)) IS NULL
             FROM active)
    ON COLUMNS(* EXCLUDE (input_day, owner_tpid, owner_eapid)) INTO NAME column_name VALUE is_missing
)
SELECT input_day AS extract_date, tpid, eapid, w.column_name, segment_ids, count(*) AS active_rows,
       count(*) FILTER (is_missing) AS null_rows, null_rows / active_rows AS null_share
FROM (SELECT tpid, eapid, column_name, list(DISTINCT segment_type_id ORDER BY segment_type_id) AS segment_ids
      FROM words GROUP BY ALL) w
JOIN cells c ON owner_tpid = tpid AND owner_eapid = eapid AND c.column_name = w.column_name
GROUP BY input_day, tpid, eapid, w.column_name, segment_ids
