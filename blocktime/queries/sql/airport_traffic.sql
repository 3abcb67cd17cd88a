WITH departures AS (
    SELECT known_origin, count(*) AS flights, avg(arr_delay) AS avg_arr_delay, avg(delayed) AS pct_delayed
    FROM described_flights GROUP BY ALL
), arrivals AS (
    SELECT known_dest, count(*) AS flights FROM described_flights GROUP BY ALL
)
SELECT
    ifnull(known_origin, known_dest) AS airport_code,
    ifnull(departures.flights, 0) AS total_flights, avg_arr_delay, pct_delayed,
    ifnull(arrivals.flights, 0) AS flights_to_destination
FROM departures FULL JOIN arrivals ON known_origin IS NOT DISTINCT FROM known_dest
