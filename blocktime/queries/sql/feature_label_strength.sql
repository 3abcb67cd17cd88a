WITH features (place, feature) AS (
    VALUES
        (1, 'prev_flight_arr_delay'), (2, 'origin_hourly_avg_delay_30d'), (3, 'origin_hourly_flight_count'),
        (4, 'carrier_90d_avg_delay'), (5, 'route_90d_avg_delay'), (6, 'is_weekend'), (7, 'is_holiday_season')
), cases AS (
    SELECT
        unnest(generate_series(1, 7)) AS place,
        unnest([
            prev_flight_arr_delay, origin_hourly_avg_delay_30d, origin_hourly_flight_count,
            carrier_90d_avg_delay, route_90d_avg_delay, is_weekend::INT, is_holiday_season::INT
        ]) AS value,
        arr_delay_15plus AS delayed
    FROM enrich_flights
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM cases
    WINDOW rising AS (PARTITION BY place ORDER BY value NULLS LAST)
)
SELECT
    feature,
    count(value) AS flights,
    count(value) FILTER (delayed) AS delayed_flights,
    (avg(mid_rank) FILTER (delayed AND value IS NOT NULL) - (delayed_flights + 1) / 2)
        / nullif(flights - delayed_flights, 0) AS auc,
    nullif(corr(value, delayed::INT), 'NaN') AS correlation
FROM features
LEFT JOIN ranked USING (place)
GROUP BY feature
