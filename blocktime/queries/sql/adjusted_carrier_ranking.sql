WITH RECURSIVE fitted AS (
    SELECT
        0 AS step, carrier_code, origin, dep_hour, delayed, avg(delayed) OVER () AS overall,
        0::DOUBLE AS carrier_effect, 0::DOUBLE AS slot_effect
    FROM labelled_flights
    UNION ALL
    SELECT * REPLACE (avg(delayed - overall - carrier_effect) OVER (PARTITION BY origin, dep_hour) AS slot_effect)
    FROM (
        SELECT * REPLACE (
            step + 1 AS step, avg(delayed - overall - slot_effect) OVER (PARTITION BY carrier_code) AS carrier_effect
        )
        FROM fitted
        WHERE step < 10
    )
)
SELECT
    carrier_code, count(*) AS total_flights, avg(delayed) AS pct_delayed,
    any_value(overall + carrier_effect) AS adjusted_pct_delayed
FROM fitted
WHERE step = 10
GROUP BY ALL
