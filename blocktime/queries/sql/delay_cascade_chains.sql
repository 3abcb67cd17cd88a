WITH RECURSIVE links AS (
    SELECT
        flight_id, tail_number, arr_delay,
        CASE WHEN late_aircraft_delay > 0 AND lag(delayed) OVER legs = 1 THEN lag(flight_id) OVER legs END AS parent
    FROM labelled_flights
    WHERE tail_number <> ''
    WINDOW legs AS (PARTITION BY tail_number ORDER BY fl_date, dep_time NULLS FIRST, flight_id)
    QUALIFY delayed = 1
), traced AS (
    SELECT flight_id, flight_id AS root_flight_id, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.flight_id, root_flight_id, depth + 1 FROM traced JOIN links ON parent = traced.flight_id
)
SELECT
    flight_id, tail_number, root_flight_id, depth,
    count(*) OVER (PARTITION BY root_flight_id) AS chain_flights,
    sum(arr_delay) OVER (PARTITION BY root_flight_id) AS chain_minutes
FROM links JOIN traced USING (flight_id)
