SELECT country, count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay
FROM completed_flights
JOIN dim_airports ON origin = airport_code AND is_current
GROUP BY country
ORDER BY total_flights DESC, country NULLS FIRST
LIMIT 100
