WITH RECURSIVE late AS (
    SELECT origin, dest, sum(arr_delay) AS minutes
    FROM completed_flights
    WHERE origin <> '' AND dest <> '' AND origin <> dest AND arr_delay >= 15
    GROUP BY ALL
), airports AS (
    SELECT airport_code, count(*) OVER () AS n, airport_code NOT IN (SELECT dest FROM late) AS has_no_arrivals
    FROM (SELECT origin AS airport_code FROM late UNION SELECT dest FROM late)
), shares AS (
    SELECT dest AS giver, origin AS taker, minutes / sum(minutes) OVER (PARTITION BY dest) AS share FROM late
    UNION ALL
    SELECT airport_code, airport_code, 0 FROM airports
), scores AS (
    SELECT 0 AS step, airport_code, 1 / n AS score FROM airports
    UNION ALL
    SELECT step + 1, taker, 0.15 / any_value(n) + 0.85 * (sum(score * share) + any_value(for_all / n))
    FROM (SELECT *, sum(if(has_no_arrivals, score, 0)) OVER () AS for_all FROM scores JOIN airports USING (airport_code))
    JOIN shares ON airport_code = giver
    WHERE step < 20
    GROUP BY step, taker
)
SELECT airport_code, score, (SELECT ifnull(sum(minutes), 0) FROM late WHERE origin = airport_code) AS delay_minutes_sent
FROM scores
WHERE step = 20
