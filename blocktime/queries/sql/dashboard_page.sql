WITH selected AS (
    SELECT * FROM described_flights SEMI JOIN slice_facts USING (flight_id)
), visuals AS (
    SELECT 'kpi' AS visual, count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay, avg(delayed) AS pct_delayed
    FROM selected
    UNION ALL BY NAME
    SELECT 'carrier' AS visual, carrier_name, avg(delayed) AS pct_delayed FROM selected GROUP BY carrier_name
    UNION ALL BY NAME
    SELECT 'trend' AS visual, flight_month, sum(avg_arr_delay) AS avg_arr_delay
    FROM carrier_monthly_performance WHERE carrier_name IN ('Velmorix Air', 'Quillavo Airways') GROUP BY flight_month
    UNION ALL BY NAME
    SELECT 'route' AS visual, * FROM route_summary
)
SELECT visual, carrier_name, flight_month, origin, dest, total_flights, avg_arr_delay, pct_delayed FROM visuals
