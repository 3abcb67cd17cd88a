SELECT * FROM carrier_monthly_performance
