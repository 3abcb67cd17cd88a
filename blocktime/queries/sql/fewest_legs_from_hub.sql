WITH RECURSIVE routes AS (
    SELECT DISTINCT flight_year, flight_month, origin, dest
    FROM completed_flights
    WHERE origin <> '' AND dest <> '' AND origin <> dest AND flight_year IS NOT NULL AND flight_month IS NOT NULL
), airports AS (
    SELECT DISTINCT flight_year, flight_month, unnest([origin, dest]) AS airport_code FROM routes
), walks AS (
    SELECT *, 0 AS legs FROM airports WHERE airport_code = 'QXH'
    UNION
    SELECT flight_year, flight_month, dest, legs + 1
    FROM walks JOIN routes USING (flight_year, flight_month)
    WHERE origin = airport_code AND legs < (SELECT count(DISTINCT airport_code) FROM airports)
)
SELECT flight_year, flight_month, airport_code, min(legs) AS legs
FROM airports LEFT JOIN walks USING (flight_year, flight_month, airport_code)
GROUP BY ALL
