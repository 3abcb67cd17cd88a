SELECT
    flight_id,
    fl_date,
    (day_of_week BETWEEN 6 AND 7) IS TRUE AS is_weekend,
    (flight_month BETWEEN 11 AND 12) IS TRUE AS is_holiday_season
FROM completed_flights
