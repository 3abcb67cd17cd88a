WITH due AS (
    SELECT run_at, unnest(generate_series(TIMESTAMP '2025-01-01', make_timestamp(epoch_us(run_at)), INTERVAL 1 MONTH)) AS start
    FROM (SELECT DISTINCT loaded_at AS run_at FROM flights_raw)
)
SELECT
    run_at, year(start)::INT AS flight_year, month(start)::INT AS flight_month,
    count(*) FILTER (loaded_at = run_at) AS rows_added
FROM due
LEFT JOIN flights_raw ON year = year(start) AND month = month(start)
GROUP BY run_at, start
HAVING count(*) FILTER (loaded_at < run_at) = 0
