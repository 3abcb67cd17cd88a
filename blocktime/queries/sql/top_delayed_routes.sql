SELECT origin, dest, avg(arr_delay) AS avg_arr_delay
FROM flights_with_route
WHERE arr_delay IS NOT NULL
GROUP BY ALL
ORDER BY avg_arr_delay DESC, origin, dest
LIMIT 5
