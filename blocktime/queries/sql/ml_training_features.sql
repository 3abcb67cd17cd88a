SELECT
    flight_id, flight_year, flight_month, day_of_month, day_of_week, fl_date, flight_number, tail_number,
    carrier_code, carrier_name,
    leaving.airport_code AS origin, leaving.city AS origin_city, landing.airport_code AS dest, landing.city AS dest_city,
    crs_dep_time, dep_time, dep_delay, crs_arr_time, arr_time, arr_delay, air_time, distance,
    prev_flight_arr_delay, origin_hourly_avg_delay_30d, origin_hourly_flight_count,
    carrier_90d_avg_delay, route_90d_avg_delay, is_weekend, is_holiday_season, arr_delay_15plus
FROM build_fact
LEFT JOIN dim_carriers USING (carrier_sk)
LEFT JOIN dim_airports leaving ON origin_airport_sk = leaving.airport_sk
LEFT JOIN dim_airports landing ON dest_airport_sk = landing.airport_sk
