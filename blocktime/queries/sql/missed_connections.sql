WITH flown AS (
    SELECT * FROM timetable WHERE NOT cancelled AND NOT diverted
)
SELECT
    inbound.dest AS airport_code, inbound.carrier_code, date_trunc('month', inbound.fl_date)::DATE AS fl_month,
    count(DISTINCT inbound.flight_id) AS arrivals,
    count(onward.flight_id) / arrivals AS avg_connections,
    avg((onward.leaves < inbound.arrives + inbound.arr_delay + 30)::INT) AS pct_missed
FROM flown inbound
LEFT JOIN flown onward
    ON onward.carrier_code = inbound.carrier_code AND onward.origin = inbound.dest
    AND onward.leaves >= inbound.arrives + 30 AND onward.leaves <= inbound.arrives + 180
WHERE inbound.dest <> '' AND inbound.arrives IS NOT NULL AND inbound.arr_delay IS NOT NULL
GROUP BY 1, 2, 3
