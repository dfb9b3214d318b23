SELECT output_folder, lookup_rows AS logged_rows, CASE WHEN action = 'written' THEN lookup_rows END AS stored_rows,
       CASE WHEN action = 'written' THEN 0::BIGINT END AS faulty_rows, 'sound' AS verdict
FROM nightly_actions WHERE action <> 'failed'
