WITH batches AS (
    SELECT flight_id, 1 + (loaded_at >= '2026-01-01 00:00:00+00')::INT + (loaded_at >= '2026-05-01 00:00:00+00')::INT AS batch
    FROM flights_raw
)
SELECT
    origin, dest, flight_year, flight_month, count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay,
    min(batch) AS first_batch, max(batch) AS last_batch
FROM described_flights JOIN batches USING (flight_id)
WHERE known_origin IS NOT NULL AND known_dest IS NOT NULL
GROUP BY ALL
