SELECT flight_id, fl_date, flight_number, prev_flight_arr_delay, dep_delay, arr_delay, arr_delay_15plus
FROM enrich_flights
WHERE prev_flight_arr_delay >= 60
QUALIFY row_number() OVER (ORDER BY prev_flight_arr_delay DESC, flight_id) <= 20
