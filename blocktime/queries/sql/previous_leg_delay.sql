SELECT flight_id, fl_date, tail_number, lag(arr_delay) OVER legs AS prev_flight_arr_delay
FROM completed_flights
WINDOW legs AS (PARTITION BY tail_number ORDER BY fl_date, dep_time NULLS FIRST, flight_id)
