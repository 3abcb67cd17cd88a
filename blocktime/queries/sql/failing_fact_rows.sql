SELECT flight_id, 'origin_airport_sk' AS column_name, 'not_null' AS check_name, 'warn' AS severity, NULL::DOUBLE AS bad_value
FROM described_flights WHERE known_origin IS NULL
UNION ALL SELECT flight_id, 'dest_airport_sk', 'not_null', 'warn', NULL FROM described_flights WHERE known_dest IS NULL
UNION ALL SELECT flight_id, 'air_time', 'accepted_range', 'error', air_time FROM described_flights WHERE air_time < 0
UNION ALL SELECT flight_id, 'distance', 'accepted_range', 'error', distance FROM described_flights WHERE distance < 0
