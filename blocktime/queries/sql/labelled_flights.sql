SELECT *, (crs_dep_time // 100)::INT AS dep_hour, ((arr_delay >= 15) IS TRUE)::INT AS delayed
FROM completed_flights
