SELECT
    tail_number,
    row_number() OVER as_flown AS legs,
    flight_id AS last_flight_id, fl_date AS last_date, dest AS last_dest, arr_delay AS last_arr_delay,
    lag(arr_delay) OVER as_flown AS prev_flight_arr_delay
FROM completed_flights
WHERE tail_number <> ''
WINDOW as_flown AS (PARTITION BY tail_number ORDER BY fl_date, dep_time NULLS FIRST, flight_id)
QUALIFY lead(flight_id) OVER as_flown IS NULL
