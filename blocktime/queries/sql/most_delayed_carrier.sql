SELECT carrier_name, sum(delayed)::BIGINT AS delayed_flights
FROM described_flights
WHERE carrier_sk IS NOT NULL AND flight_month = 3
GROUP BY ALL
ORDER BY delayed_flights DESC, carrier_name NULLS FIRST
LIMIT 1
