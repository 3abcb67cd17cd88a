SELECT
    flights.*, prev_flight_arr_delay, origin_hourly_avg_delay_30d, origin_hourly_flight_count,
    carrier_90d_avg_delay, route_90d_avg_delay, is_weekend, is_holiday_season, arr_delay_15plus
FROM completed_flights flights
JOIN previous_leg_delay USING (flight_id)
JOIN origin_hour_trailing_delay USING (flight_id)
JOIN origin_hour_density USING (flight_id)
JOIN carrier_trailing_delay USING (flight_id)
JOIN route_trailing_delay USING (flight_id)
JOIN calendar_flags USING (flight_id)
JOIN delay_label USING (flight_id)
