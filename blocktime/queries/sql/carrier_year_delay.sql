SELECT count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay
FROM described_flights
WHERE flight_year = 2025 AND carrier_name = 'Quillavo Airways'
