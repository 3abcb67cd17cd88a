SELECT origin, dest, avg(avg_arr_delay) AS avg_arr_delay, sum(total_flights)::BIGINT AS total_flights
FROM route_delay_trends
GROUP BY ALL
