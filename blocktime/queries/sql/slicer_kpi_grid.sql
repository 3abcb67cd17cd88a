SELECT
    grain,
    if(grain IN ('month_carrier', 'month'), flight_month, NULL) AS flight_month,
    if(grain IN ('month_carrier', 'carrier'), carrier_name, NULL) AS carrier_name,
    count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay, avg(delayed) AS pct_delayed
FROM (SELECT *, unnest(['month_carrier', 'month', 'carrier', 'all']) AS grain FROM described_flights)
GROUP BY 1, 2, 3
