SELECT flight_id, fl_date, carrier_code, avg(arr_delay) OVER earlier AS carrier_90d_avg_delay
FROM completed_flights
WINDOW earlier AS (
    PARTITION BY carrier_code ORDER BY fl_date, crs_dep_time NULLS FIRST, flight_id
    ROWS 90 PRECEDING EXCLUDE CURRENT ROW
)
