SELECT environment, locale, segment_type_id::BIGINT AS segment_type_id, count(*) AS lookup_rows,
       count(DISTINCT email_address) AS addresses
FROM main_lookups
WHERE input_day = DATE '2018-02-08'
GROUP BY ALL
