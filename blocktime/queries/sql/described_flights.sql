-- Each completed flight with the current versions of its carrier and airports, null where there is none.
SELECT
    flights.*,
    carrier.carrier_sk, carrier.carrier_name,
    leaving.airport_sk AS origin_airport_sk, leaving.airport_code AS known_origin,
    leaving.airport_name AS origin_airport, leaving.city AS origin_city, leaving.timezone AS origin_timezone,
    landing.airport_sk AS dest_airport_sk, landing.airport_code AS known_dest, landing.city AS dest_city,
    landing.country AS dest_country
FROM labelled_flights flights
LEFT JOIN (FROM dim_carriers WHERE is_current) carrier ON flights.carrier_code = carrier.carrier_code
LEFT JOIN (FROM dim_airports WHERE is_current) leaving ON flights.origin = leaving.airport_code
LEFT JOIN (FROM dim_airports WHERE is_current) landing ON flights.dest = landing.airport_code
