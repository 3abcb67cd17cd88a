SELECT
    flight_year, carrier_name, dest_country,
    count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay, avg(if(arr_delay >= 15, 1, 0)) AS pct_delayed
FROM described_flights
GROUP BY ALL
