SELECT
    is_holiday_season, is_weekend, dep_hour,
    count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay, avg(delayed) AS pct_delayed
FROM labelled_flights JOIN calendar_flags USING (flight_id)
GROUP BY ALL
