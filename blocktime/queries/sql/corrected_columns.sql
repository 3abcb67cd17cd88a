WITH records AS (
    SELECT COLUMNS(* EXCLUDE (flight_id))::VARCHAR
    FROM stage_flights
    QUALIFY count(*) OVER (PARTITION BY fl_date, carrier_code, flight_number, origin, dest) > 1
), flights AS (
    SELECT column_name, count(DISTINCT [value]) > 1 AS is_changed
    FROM records UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (fl_date, carrier_code, flight_number, origin, dest)))
    )
    GROUP BY column_name, fl_date, carrier_code, flight_number, origin, dest
)
SELECT column_name, count(*) AS repeated_flights, count(*) FILTER (is_changed) AS corrected_flights
FROM flights
GROUP BY column_name
HAVING corrected_flights > 0
