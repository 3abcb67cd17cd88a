SELECT
    loaded_at,
    count(*) AS raw_rows,
    count(*) FILTER (flightdate IS NULL OR reporting_airline IS NULL) AS dropped_rows,
    count(flown.flight_id) AS completed_rows,
    count(disrupted.flight_id) AS disrupted_rows,
    count(flown.flight_id) FILTER (known_origin IS NULL OR known_dest IS NULL) AS unknown_airport_rows,
    count(*) FILTER (flown.air_time < 0 OR flown.distance < 0) AS out_of_range_rows,
    if(out_of_range_rows > 0, 'fail', if(unknown_airport_rows > 0, 'warn', 'pass')) AS status
FROM flights_raw
LEFT JOIN described_flights flown USING (flight_id)
LEFT JOIN disrupted_flights disrupted USING (flight_id)
GROUP BY loaded_at
