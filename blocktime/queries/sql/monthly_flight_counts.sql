SELECT year AS flight_year, month AS flight_month, count(*) AS flight_count FROM flights_raw GROUP BY ALL
