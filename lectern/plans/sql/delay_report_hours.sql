SELECT run_id, TRY_CAST(regexp_replace(month, '\s', '', 'g') AS INTEGER) AS month_no,
       arrival / 60 AS arrival_hours, departure / 60 AS departure_hours, combined / 60 AS combined_hours
FROM delay_parts WHERE month IS DISTINCT FROM 'Month'
ORDER BY run_id, month_no
