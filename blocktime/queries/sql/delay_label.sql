SELECT flight_id, arr_delay, delayed = 1 AS arr_delay_15plus FROM labelled_flights
