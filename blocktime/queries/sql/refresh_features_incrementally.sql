SELECT
    flight_id, fl_date, prev_flight_arr_delay, origin_hourly_avg_delay_30d, origin_hourly_flight_count,
    carrier_90d_avg_delay, route_90d_avg_delay
FROM enrich_flights
