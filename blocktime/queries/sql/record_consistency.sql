WITH verdicts AS (
    SELECT
        flight_id,
        date_trunc('month', fl_date)::DATE AS fl_month,
        flight_year = year(fl_date) AND flight_month = month(fl_date) AS month_of_date,
        day_of_week = isodow(fl_date) AS weekday_of_date,
        (crs_dep_time // 100 * 60 + crs_dep_time % 100 + dep_delay - dep_time // 100 * 60 - dep_time % 100) % 1440 = 0
            AS departure_shows_delay,
        (crs_arr_time // 100 * 60 + crs_arr_time % 100 + arr_delay - arr_time // 100 * 60 - arr_time % 100) % 1440 = 0
            AS arrival_shows_delay,
        arr_delay = dep_delay + (actual_elapsed_time - crs_elapsed_time) AS delays_differ_by_time_lost,
        air_time <= actual_elapsed_time AS air_time_within_elapsed,
        CASE WHEN arr_delay >= 15
            THEN arr_delay = carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay
        END AS causes_add_up_to_delay
    FROM completed_flights
)
SELECT
    fl_month, rule, count(holds) AS checked_flights, count(*) FILTER (NOT holds) AS failures,
    min(flight_id) FILTER (NOT holds) AS example_flight_id
FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (flight_id, fl_month))))
GROUP BY ALL
