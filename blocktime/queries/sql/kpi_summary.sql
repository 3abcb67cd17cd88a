SELECT count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay, avg(delayed) AS pct_delayed FROM labelled_flights
