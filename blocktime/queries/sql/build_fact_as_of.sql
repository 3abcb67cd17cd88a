SELECT fact.* REPLACE (
    carrier.carrier_sk AS carrier_sk, leaving.airport_sk AS origin_airport_sk, landing.airport_sk AS dest_airport_sk
)
FROM build_fact fact
JOIN (SELECT *, fl_date || ' 00:00:00' AS moment FROM completed_flights) flights USING (flight_id)
LEFT JOIN dim_carriers carrier
    ON flights.carrier_code = carrier.carrier_code AND carrier.valid_from <= moment AND moment < carrier.valid_to
LEFT JOIN dim_airports leaving
    ON origin = leaving.airport_code AND leaving.valid_from <= moment AND moment < leaving.valid_to
LEFT JOIN dim_airports landing
    ON dest = landing.airport_code AND landing.valid_from <= moment AND moment < landing.valid_to
