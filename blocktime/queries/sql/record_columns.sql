SELECT column_name, data_type
FROM information_schema.columns
WHERE table_name = 'flights_raw' AND column_name NOT IN ('flight_id', 'loaded_at')
