WITH daily AS (
    SELECT origin, fl_date, count(*) AS flights, count(*) FILTER (cancelled OR diverted OR arr_delay >= 15) AS troubled
    FROM stage_flights
    WHERE origin <> ''
    GROUP BY ALL
), compared AS (
    SELECT *, sum(troubled) OVER other_days / sum(flights) OVER other_days AS usual, usual * flights AS expected
    FROM daily
    WINDOW other_days AS (
        PARTITION BY origin ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
), bad_days AS (
    SELECT origin, fl_date, lag(fl_date) OVER (PARTITION BY origin ORDER BY fl_date) AS previous
    FROM compared
    WHERE troubled >= 3 AND troubled >= 1.5 * expected AND troubled >= expected + 3 * sqrt(expected * (1 - usual))
), dated AS (
    SELECT
        origin, fl_date,
        max(fl_date) FILTER (previous IS DISTINCT FROM fl_date - 1) OVER (PARTITION BY origin ORDER BY fl_date)
            AS first_date
    FROM bad_days
), runs AS (
    SELECT
        origin, first_date, max(fl_date) AS last_date, count(*) AS flights,
        count(*) FILTER (cancelled OR diverted OR arr_delay >= 15) AS troubled_flights,
        count(*) FILTER (cancelled) AS cancelled_flights,
        [sum(carrier_delay), sum(weather_delay), sum(nas_delay), sum(security_delay), sum(late_aircraft_delay)] AS causes
    FROM dated JOIN stage_flights USING (origin, fl_date)
    GROUP BY origin, first_date
)
SELECT
    * EXCLUDE causes,
    CASE WHEN list_max(causes) > 0 THEN
        ['carrier', 'weather', 'nas', 'security', 'late_aircraft'][list_position(causes, list_max(causes))]
    END AS leading_cause
FROM runs
