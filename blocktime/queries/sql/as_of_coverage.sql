WITH pairs AS (
    SELECT
        now.flight_year,
        now.flight_month,
        unnest(['carrier', 'origin', 'dest']) AS code_role,
        unnest([now.carrier_sk, now.origin_airport_sk, now.dest_airport_sk]) AS current_key,
        unnest([past.carrier_sk, past.origin_airport_sk, past.dest_airport_sk]) AS past_key
    FROM build_fact now JOIN build_fact_as_of past USING (flight_id)
)
SELECT
    flight_year, flight_month, code_role,
    count(*) FILTER (current_key = past_key) AS same_version,
    count(*) FILTER (current_key <> past_key) AS other_version,
    count(*) FILTER (current_key IS NOT NULL AND past_key IS NULL) AS before_history,
    count(*) FILTER (current_key IS NULL AND past_key IS NULL) AS unknown_code
FROM pairs
GROUP BY ALL
