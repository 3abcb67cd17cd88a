SELECT 'flights_raw' AS source, count(*) AS row_count FROM flights_raw
UNION ALL SELECT 'airports_lookup', count(*) FROM airports_lookup
UNION ALL SELECT 'carriers_lookup', count(*) FROM carriers_lookup
