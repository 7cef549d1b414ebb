SELECT run_id, part_file, line_no, month, arrival, departure, combined
FROM delay_parts WHERE month IS DISTINCT FROM 'Month'
