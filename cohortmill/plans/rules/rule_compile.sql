SELECT rule_id, tpid, eapid, segment_type_id, predicate,
       list_sort(list_intersect(
           regexp_extract_all(lower(regexp_replace(predicate, '''[^'']*''', ' ', 'g')), '\w+'),
           (SELECT list(column_name) FROM (DESCRIBE traveler_profiles)))) AS columns_read
FROM rules
