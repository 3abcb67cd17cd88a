WITH legs AS (
    SELECT
        *,
        epoch(fl_date) / 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 + dep_delay
            - 60 * try_cast(origin_timezone AS DOUBLE) AS departure,
        departure + actual_elapsed_time AS arrival
    FROM described_flights
    WHERE tail_number <> '' AND regexp_full_match(origin_timezone, '[+-]?\d+(\.\d+)?') AND arrival IS NOT NULL
)
SELECT
    flight_id,
    tail_number,
    to_timestamp(60 * departure) AS departed_at,
    to_timestamp(60 * arrival) AS arrived_at,
    lag(flight_id) OVER in_time AS prev_flight_id,
    departure - lag(arrival) OVER in_time AS ground_minutes,
    CASE WHEN row_number() OVER in_time > 1 THEN (lag(dest) OVER in_time = origin) IS TRUE END AS connected
FROM legs
WINDOW in_time AS (PARTITION BY tail_number ORDER BY departure, flight_id)
