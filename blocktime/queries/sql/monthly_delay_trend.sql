SELECT flight_month, sum(avg_arr_delay) AS sum_avg_arr_delay FROM carrier_monthly_performance GROUP BY ALL
