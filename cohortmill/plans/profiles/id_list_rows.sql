SELECT extract_date, traveler_id, email_address, unnest(list_distinct(tokens)) AS token,
       array_to_string(tokens, '#') AS token_concat
FROM (SELECT *, list_filter(split(test_keys, '#'), lambda t: t <> '') AS tokens FROM traveler_profiles)
