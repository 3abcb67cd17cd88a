SELECT flight_id, fl_date, origin, crs_dep_time, avg(dep_delay) OVER earlier AS origin_hourly_avg_delay_30d
FROM labelled_flights
WINDOW earlier AS (
    PARTITION BY origin, dep_hour ORDER BY fl_date, crs_dep_time NULLS FIRST, flight_id
    ROWS 30 PRECEDING EXCLUDE CURRENT ROW
)
