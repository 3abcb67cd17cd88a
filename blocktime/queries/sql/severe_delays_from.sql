SELECT flight_id, fl_date, flight_number, carrier_name, origin_airport, dep_delay, arr_delay
FROM described_flights
WHERE carrier_sk IS NOT NULL AND known_origin = 'QXH' AND arr_delay >= 60
