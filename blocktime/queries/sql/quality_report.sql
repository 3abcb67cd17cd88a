WITH tests (table_name, column_name, check_name, severity, failures) AS (
    SELECT 'fct_flights', 'origin_airport_sk', 'not_null', 'warn', count(*) FROM build_fact WHERE origin_airport_sk IS NULL
    UNION ALL
    SELECT 'fct_flights', 'dest_airport_sk', 'not_null', 'warn', count(*) FROM build_fact WHERE dest_airport_sk IS NULL
    UNION ALL
    SELECT 'fct_flights', 'air_time', 'accepted_range', 'error', count(*) FROM build_fact WHERE air_time < 0
    UNION ALL
    SELECT 'fct_flights', 'distance', 'accepted_range', 'error', count(*) FROM build_fact WHERE distance < 0
    UNION ALL
    SELECT 'dim_airports', 'airport_sk', 'not_null', 'error', count(*) FROM dim_airports WHERE airport_sk IS NULL
    UNION ALL
    SELECT 'dim_carriers', 'carrier_sk', 'not_null', 'error', count(*) FROM dim_carriers WHERE carrier_sk IS NULL
    UNION ALL
    SELECT 'dim_airports', 'airport_sk', 'unique', 'error', count(airport_sk)
    FROM (SELECT airport_sk FROM dim_airports GROUP BY airport_sk HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_carriers', 'carrier_sk', 'unique', 'error', count(carrier_sk)
    FROM (SELECT carrier_sk FROM dim_carriers GROUP BY carrier_sk HAVING count(*) > 1)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status FROM tests
