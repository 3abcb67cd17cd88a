WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY carrier_code, origin, dest ORDER BY actual_elapsed_time) AS place,
        count(*) OVER (PARTITION BY carrier_code, origin, dest) AS total
    FROM completed_flights
    WHERE crs_elapsed_time IS NOT NULL AND actual_elapsed_time IS NOT NULL
)
SELECT
    carrier_code, origin, dest, count(*) AS flights, avg(crs_elapsed_time) AS avg_scheduled_minutes,
    min(actual_elapsed_time) FILTER (100 * place >= 50 * total) AS median_minutes,
    min(actual_elapsed_time) FILTER (100 * place >= 85 * total) AS reliable_minutes,
    avg((actual_elapsed_time <= crs_elapsed_time)::INT) AS pct_within_schedule,
    avg_scheduled_minutes - median_minutes AS padding_minutes
FROM ranked
GROUP BY carrier_code, origin, dest
