SELECT
    flight_id, flight_year, flight_month, day_of_month, day_of_week, fl_date, flight_number, tail_number,
    carrier_sk, origin_airport_sk, dest_airport_sk,
    crs_dep_time, dep_time, dep_delay, crs_arr_time, arr_time, arr_delay, air_time, distance,
    prev_flight_arr_delay, origin_hourly_avg_delay_30d, origin_hourly_flight_count,
    carrier_90d_avg_delay, route_90d_avg_delay, is_weekend, is_holiday_season, arr_delay_15plus
FROM enrich_flights
JOIN (SELECT flight_id, carrier_sk, origin_airport_sk, dest_airport_sk FROM described_flights) USING (flight_id)
