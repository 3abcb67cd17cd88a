SELECT
    CASE
        WHEN flightdate IS NULL OR reporting_airline IS NULL THEN 'dropped'
        WHEN cancelled = 0 AND diverted = 0 THEN 'completed'
        WHEN cancelled <> 0 OR diverted <> 0 THEN 'disrupted'
        ELSE 'unclassified'
    END AS status,
    count(*) AS row_count
FROM flights_raw
GROUP BY status
