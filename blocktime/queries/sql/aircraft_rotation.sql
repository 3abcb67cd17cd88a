SELECT flight_id, tail_number, fl_date, dep_time, arr_delay, prev_flight_arr_delay
FROM enrich_flights
WHERE tail_number = 'Z104AA'
QUALIFY row_number() OVER (ORDER BY fl_date, dep_time NULLS FIRST, flight_id) <= 10
