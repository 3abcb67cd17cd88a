SELECT
    flight_id, fl_date, origin, dep_hour,
    count(*) OVER days_before AS prior_flights,
    avg(dep_delay) OVER days_before AS avg_dep_delay_30_days
FROM labelled_flights
WINDOW days_before AS (PARTITION BY origin, dep_hour ORDER BY fl_date RANGE INTERVAL 30 DAYS PRECEDING EXCLUDE GROUP)
