SELECT
    flight_id, fl_date, carrier_code, origin, dest,
    avg(arr_delay) OVER of_carrier AS carrier_avg_delay_90_days,
    avg(arr_delay) OVER of_route AS route_avg_delay_90_days
FROM completed_flights
WINDOW
    of_carrier AS (PARTITION BY carrier_code ORDER BY fl_date RANGE INTERVAL 90 DAYS PRECEDING EXCLUDE GROUP),
    of_route AS (PARTITION BY origin, dest ORDER BY fl_date RANGE INTERVAL 90 DAYS PRECEDING EXCLUDE GROUP)
