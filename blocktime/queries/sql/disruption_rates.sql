WITH counted AS (
    SELECT
        *,
        count(*) FILTER (cancelled AND cancellation_code <> '')
            OVER (PARTITION BY origin, flight_year, flight_month, cancellation_code) AS with_this_code
    FROM stage_flights
)
SELECT
    origin, flight_year, flight_month,
    count(*) AS scheduled_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    count(*) FILTER (diverted) AS diverted_flights,
    count(*) FILTER (cancelled OR diverted) / count(*) AS disruption_rate,
    first(cancellation_code ORDER BY with_this_code DESC, cancellation_code) FILTER (with_this_code > 0)
        AS top_cancellation_code
FROM counted
GROUP BY ALL
