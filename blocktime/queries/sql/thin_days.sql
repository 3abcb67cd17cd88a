WITH daily AS (
    SELECT carrier_code, fl_date, count(*) AS flights FROM stage_flights GROUP BY ALL
), usual AS (
    SELECT carrier_code, fl_date + 7 * weeks::INT AS fl_date, avg(flights) AS usual_flights
    FROM (SELECT *, unnest(range(1, 9)) AS weeks FROM daily)
    GROUP BY 1, 2
)
SELECT carrier_code, fl_date, coalesce(flights, 0) AS flights, usual_flights
FROM usual LEFT JOIN daily USING (carrier_code, fl_date)
WHERE coalesce(daily.flights, 0) < 0.5 * usual_flights AND fl_date <= (SELECT max(fl_date) FROM daily)
