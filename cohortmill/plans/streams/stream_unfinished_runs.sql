SELECT DISTINCT source_id, start_date, start_date + INTERVAL 2 HOUR AS due_at
FROM process_details_log s
WHERE source_name = 'Segments' AND status = 'parameters are correct' AND source_id IS NOT NULL
    AND start_date IS NOT NULL
    AND NOT EXISTS (FROM central_log c
                    WHERE c.source_name = 'Segments' AND c.is_complete = 1 AND c.source_id = s.source_id
                        AND c.end_date BETWEEN s.start_date AND s.start_date + INTERVAL 2 HOUR)
