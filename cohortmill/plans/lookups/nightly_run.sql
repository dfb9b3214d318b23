SELECT locale, output_folder, action, CASE WHEN action = 'written' THEN lookup_rows END AS rows_written
FROM nightly_actions
