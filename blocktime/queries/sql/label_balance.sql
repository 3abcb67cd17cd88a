SELECT count(*) AS total, count(*) FILTER (arr_delay >= 15) AS delayed_count FROM completed_flights
