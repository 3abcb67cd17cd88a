SELECT flight_id, fl_date, flight_number, carrier_code, carrier_name, dep_delay, arr_delay
FROM described_flights
WHERE carrier_sk IS NOT NULL
