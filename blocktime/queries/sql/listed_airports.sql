SELECT
    iata AS airport_code, trim(name, ' ') AS airport_name, trim(city, ' ') AS city, trim(country, ' ') AS country,
    latitude, longitude, timezone, tz_database_timezone, airport_id, extracted_at
FROM airports_lookup
WHERE type = 'airport' AND iata <> '\N'
