SELECT origin, fl_date, dep_hour, count(*) AS flight_count, avg(dep_delay) AS avg_dep_delay, max(dep_delay) AS max_dep_delay
FROM labelled_flights
GROUP BY ALL
