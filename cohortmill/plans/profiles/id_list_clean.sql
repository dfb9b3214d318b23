SELECT traveler_id, test_keys,
       CASE WHEN test_keys IS NOT NULL THEN coalesce(array_to_string(kept_once, '#'), '') END AS as_set,
       CASE WHEN test_keys IS NOT NULL THEN coalesce(array_to_string(non_empty, '#'), '') END AS without_empties
FROM (SELECT *, list_sort(list_distinct(list_filter(split(test_keys, '#'), lambda t: t <> '0'))) AS kept_once,
             list_filter(split(test_keys, '#'), lambda t: t <> '') AS non_empty
      FROM traveler_profiles)
