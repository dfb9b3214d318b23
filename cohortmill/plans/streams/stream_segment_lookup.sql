SELECT extract_date, tpid, eapid, locale, email_address, test_keys, unnest(segment_ids) AS segment_type_id,
       array_to_string(segment_ids, '#') AS segment_type_id_concat
FROM row_sets
