SELECT flight_year, flight_month FROM monthly_flight_counts WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL
