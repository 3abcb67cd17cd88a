SELECT carrier_code, fl_date + later::INT AS as_of_date, count(*) AS flights, avg(arr_delay) AS avg_arr_delay
FROM (SELECT carrier_code, fl_date, arr_delay, unnest(generate_series(1, 90)) AS later FROM completed_flights)
GROUP BY ALL
