SELECT flight_id, fl_date, origin, crs_dep_time, count(*) OVER slot AS origin_hourly_flight_count
FROM labelled_flights
WINDOW slot AS (PARTITION BY origin, fl_date, dep_hour)
