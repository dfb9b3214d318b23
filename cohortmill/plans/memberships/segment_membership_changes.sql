WITH numbered AS (SELECT * EXCLUDE (extract_date) FROM members JOIN days USING (extract_date)),
day_after AS (SELECT * REPLACE (day_no + 1 AS day_no) FROM numbered),
changes AS (
    SELECT *, 'entered' AS change, day_no - 1 AS outside_day FROM (FROM numbered EXCEPT FROM day_after) WHERE day_no > 1
    UNION ALL
    SELECT *, 'left', day_no FROM (FROM day_after EXCEPT FROM numbered)
),
presence AS (
    SELECT day_no AS outside_day, tpid, eapid, email_address, count(*) FILTER (mer_status = 1) AS active_rows
    FROM profiles JOIN days USING (extract_date) GROUP BY ALL
)
SELECT extract_date, tpid, eapid, segment_type_id, email_address, change,
       CASE WHEN active_rows IS NULL THEN 'absent' WHEN active_rows = 0 THEN 'inactive' ELSE 'attributes' END AS cause
FROM changes JOIN days USING (day_no) LEFT JOIN presence USING (outside_day, tpid, eapid, email_address)
