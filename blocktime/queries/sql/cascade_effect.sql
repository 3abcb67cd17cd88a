SELECT
    carrier_code,
    CASE
        WHEN prev_flight_arr_delay >= 60 THEN 'severe'
        WHEN prev_flight_arr_delay >= 15 THEN 'late'
        WHEN prev_flight_arr_delay IS NOT NULL THEN 'on_time'
        ELSE 'unknown'
    END AS previous_leg,
    count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay, avg(delayed) AS pct_delayed
FROM labelled_flights JOIN previous_leg_delay USING (flight_id)
GROUP BY ALL
