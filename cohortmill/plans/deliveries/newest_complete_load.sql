SELECT source_id, log_id, start_date, row_counts, file_path FROM newest_loads
