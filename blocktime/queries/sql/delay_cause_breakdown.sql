WITH causes AS (
    SELECT
        carrier_code, flight_year, flight_month, replace(name, '_delay', '') AS cause,
        sum(value) AS delay_minutes, count(*) FILTER (value > 0) AS flights_affected
    FROM completed_flights UNPIVOT (value FOR name IN (carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay))
    GROUP BY ALL
)
SELECT *, delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY carrier_code, flight_year, flight_month), 0) AS share
FROM causes
