SELECT
    year AS flight_year,
    month AS flight_month,
    count(*) AS raw_rows,
    count(staged.flight_id) AS staged_rows,
    count(fact.flight_id) AS fact_rows,
    count(disrupted.flight_id) AS disrupted_rows,
    staged_rows - fact_rows - disrupted_rows AS unclassified_rows,
    count(carrier_sk) AS carrier_mart_flights,
    count(known_origin || known_dest) AS route_mart_flights
FROM flights_raw
LEFT JOIN stage_flights staged USING (flight_id)
LEFT JOIN described_flights fact USING (flight_id)
LEFT JOIN disrupted_flights disrupted USING (flight_id)
GROUP BY year, month
