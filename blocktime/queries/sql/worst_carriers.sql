SELECT carrier_name, flight_month, total_flights, pct_delayed
FROM carrier_monthly_performance
WHERE flight_year = 2025
ORDER BY flight_month DESC NULLS LAST, pct_delayed DESC, carrier_name NULLS FIRST, total_flights
LIMIT 10
