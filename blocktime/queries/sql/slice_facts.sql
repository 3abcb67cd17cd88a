SELECT flight_id, fl_date, flight_number, flight_month, carrier_name, dep_delay, arr_delay
FROM described_flights
WHERE flight_month IN (6, 7, 8) AND carrier_name IN ('Velmorix Air', 'Quillavo Airways')
