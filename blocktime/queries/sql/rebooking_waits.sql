SELECT
    lost.flight_id, lost.fl_date, lost.carrier_code, lost.origin, lost.dest, lost.cancellation_code,
    first(flown.flight_id ORDER BY flown.leaves, flown.flight_id) AS next_flight_id,
    min(flown.leaves - lost.leaves) AS wait_minutes
FROM timetable lost
LEFT JOIN (FROM timetable WHERE NOT cancelled AND NOT diverted AND origin <> '' AND dest <> '') flown
    ON flown.carrier_code = lost.carrier_code AND flown.origin = lost.origin AND flown.dest = lost.dest
    AND flown.leaves > lost.leaves
WHERE lost.cancelled
GROUP BY ALL
