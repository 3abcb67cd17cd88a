SELECT DISTINCT fl_date, carrier_code, flight_number, origin, dest, carrier_name, origin_airport
FROM described_flights
WHERE arr_delay >= 60 AND carrier_sk IS NOT NULL AND known_origin IS NOT NULL
