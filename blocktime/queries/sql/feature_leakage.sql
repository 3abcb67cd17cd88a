WITH timed AS (
    SELECT
        *,
        epoch(fl_date) / 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100
            - 60 * try_cast(regexp_extract(origin_timezone, '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS due,
        due + dep_delay AS departed,
        CASE WHEN arr_delay IS NOT NULL THEN departed + actual_elapsed_time END AS arrived,
        row_number() OVER (ORDER BY fl_date, crs_dep_time NULLS FIRST, flight_id) AS place
    FROM described_flights
), minutes AS (
    SELECT
        lag(arrived) OVER (PARTITION BY tail_number ORDER BY fl_date, dep_time NULLS FIRST, flight_id) - due
            AS prev_flight_arr_delay,
        max(departed) OVER (PARTITION BY origin, dep_hour ORDER BY place ROWS 30 PRECEDING EXCLUDE CURRENT ROW) - due
            AS origin_hourly_avg_delay_30d,
        max(arrived) OVER (PARTITION BY carrier_code ORDER BY place ROWS 90 PRECEDING EXCLUDE CURRENT ROW) - due
            AS carrier_90d_avg_delay,
        max(arrived) OVER (PARTITION BY origin, dest ORDER BY place ROWS 90 PRECEDING EXCLUDE CURRENT ROW) - due
            AS route_90d_avg_delay
    FROM timed
)
SELECT
    feature, count(ahead) AS flights, count(*) FILTER (ahead > 0) AS leaking_flights,
    avg(ahead) FILTER (ahead > 0) AS avg_minutes_ahead
FROM (VALUES ('prev_flight_arr_delay'), ('origin_hourly_avg_delay_30d'), ('carrier_90d_avg_delay'), ('route_90d_avg_delay'))
    AS features(feature)
LEFT JOIN (UNPIVOT minutes ON * INTO NAME feature VALUE ahead) USING (feature)
GROUP BY feature
