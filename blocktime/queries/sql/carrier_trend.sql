SELECT carrier_code, flight_month, avg(delayed) AS pct_delayed
FROM described_flights
WHERE carrier_sk IS NOT NULL AND carrier_code IN ('Q1', 'X2', 'Z3', 'J4')
GROUP BY carrier_code, flight_year, flight_month
