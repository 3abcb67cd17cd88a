SELECT
    loads.flight_year, loads.flight_month, loads.loaded_at, count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay,
    avg(delayed) AS pct_delayed,
    count(*) / max(count(*)) OVER (PARTITION BY loads.flight_year, loads.flight_month) AS pct_loaded
FROM (
    SELECT DISTINCT flight_year, flight_month, loaded_at FROM labelled_flights JOIN flights_raw USING (flight_id)
) loads
JOIN (SELECT labelled_flights.*, loaded_at FROM labelled_flights JOIN flights_raw USING (flight_id)) known
    ON known.flight_year IS NOT DISTINCT FROM loads.flight_year
    AND known.flight_month IS NOT DISTINCT FROM loads.flight_month
    AND known.loaded_at <= loads.loaded_at
GROUP BY 1, 2, 3
