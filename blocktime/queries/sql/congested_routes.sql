SELECT * EXCLUDE (flight_year, flight_month)
FROM route_delay_trends
WHERE total_flights >= 100
ORDER BY avg_arr_delay DESC NULLS LAST, origin, dest, total_flights, avg_congestion_score NULLS FIRST
LIMIT 15
