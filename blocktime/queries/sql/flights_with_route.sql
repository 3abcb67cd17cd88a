SELECT flight_id, fl_date, flight_number, origin, origin_city, dest, dest_city, dep_delay, arr_delay
FROM described_flights
WHERE known_origin IS NOT NULL AND known_dest IS NOT NULL
