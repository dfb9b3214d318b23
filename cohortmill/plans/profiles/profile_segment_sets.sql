SELECT extract_date, tpid, eapid, email_address, test_keys, segment_ids,
       coalesce(array_to_string(segment_ids, '#'), '') AS segment_type_id_concat
FROM row_sets
