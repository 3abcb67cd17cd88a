SELECT
    known_origin AS origin, known_dest AS dest, flight_year, flight_month,
    count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay, avg(origin_hourly_avg_delay_30d) AS avg_congestion_score
FROM described_flights
JOIN origin_hour_trailing_delay USING (flight_id)
WHERE known_origin IS NOT NULL AND known_dest IS NOT NULL
GROUP BY ALL
