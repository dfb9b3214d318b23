WITH main AS (
    SELECT extract_date, tpid, eapid, email_address, list_distinct(flatten(list(segment_ids))) AS main_ids
    FROM row_sets WHERE tpid IS NOT NULL AND eapid IS NOT NULL AND email_address IS NOT NULL
    GROUP BY ALL
),
enrolled AS (
    SELECT tpid, eapid, email_address, list_distinct(list(segment_type_id)) AS loyalty_ids
    FROM (SELECT DISTINCT tpid, eapid, email_address FROM loyalty)
    LEFT JOIN loyalty_members USING (tpid, eapid, email_address)
    GROUP BY ALL
),
merged AS (
    SELECT *, list_sort(list_distinct(main_ids || coalesce(loyalty_ids, []))) AS ids
    FROM main LEFT JOIN enrolled USING (tpid, eapid, email_address)
)
SELECT extract_date, tpid, eapid, email_address, loyalty_ids IS NOT NULL AS in_loyalty,
       coalesce(array_to_string(ids, '#'), '') AS segment_type_id_concat, (len(ids) - len(main_ids))::INT AS added_ids
FROM merged
