SELECT flight_id, fl_date, origin, dest, avg(arr_delay) OVER earlier AS route_90d_avg_delay
FROM completed_flights
WINDOW earlier AS (
    PARTITION BY origin, dest ORDER BY fl_date, crs_dep_time NULLS FIRST, flight_id
    ROWS 90 PRECEDING EXCLUDE CURRENT ROW
)
