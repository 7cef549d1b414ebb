WITH lines AS (
    SELECT run_id, TRY_CAST(regexp_replace(month, '\s', '', 'g') AS INTEGER) AS month_no, arrival, departure, combined
    FROM delay_parts WHERE month IS DISTINCT FROM 'Month'
),
indexed AS (
    SELECT run_id, month_no, arrival / nullif(avg(arrival) OVER report, 0) AS a,
           departure / nullif(avg(departure) OVER report, 0) AS d, combined / nullif(avg(combined) OVER report, 0) AS c
    FROM lines WHERE month_no BETWEEN 1 AND 12 WINDOW report AS (PARTITION BY run_id)
)
SELECT month_no, count(DISTINCT run_id) AS reports, avg(a) AS arrival_index, avg(d) AS departure_index, avg(c) AS combined_index
FROM indexed GROUP BY month_no
