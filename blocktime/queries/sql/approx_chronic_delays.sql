SELECT carrier_code, origin, dest, dep_hour, count(*) AS delayed_flights
FROM labelled_flights
WHERE delayed = 1 AND origin IS NOT NULL AND dest IS NOT NULL AND dep_hour IS NOT NULL
GROUP BY carrier_code, origin, dest, dep_hour
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
