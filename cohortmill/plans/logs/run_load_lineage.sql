SELECT i.log_id, p.locale, j.job_id, l.log_id AS load_log_id,
       (epoch_us(i.start_date) - epoch_us(l.end_date)) // 1000000 AS age_seconds
FROM process_details_log i
LEFT JOIN (SELECT id, translate(locale, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS locale
           FROM process_config) p ON p.id = i.source_id
LEFT JOIN current_jobs j ON j.locale = p.locale
LEFT JOIN (FROM central_log WHERE source_name = 'ETL' AND is_complete = 1) l
    ON l.source_id = j.job_id AND l.end_date <= i.start_date
WHERE i.source_name = 'Segments' AND i.status = 'traveler data imported'
QUALIFY row_number() OVER (PARTITION BY i.log_id ORDER BY l.end_date DESC, l.log_id DESC) = 1
