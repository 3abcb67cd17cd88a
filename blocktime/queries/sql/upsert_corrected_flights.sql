SELECT staged.*, loaded_at, count(*) OVER flight AS record_count
FROM stage_flights staged JOIN (SELECT flight_id, loaded_at FROM flights_raw) USING (flight_id)
WINDOW flight AS (PARTITION BY fl_date, carrier_code, flight_number, origin, dest)
QUALIFY row_number() OVER (flight ORDER BY loaded_at DESC, flight_id DESC) = 1
