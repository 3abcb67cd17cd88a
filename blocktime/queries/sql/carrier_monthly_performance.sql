SELECT
    carrier_code, carrier_name, flight_year, flight_month,
    count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay, avg(delayed) AS pct_delayed
FROM described_flights
WHERE carrier_sk IS NOT NULL
GROUP BY ALL
