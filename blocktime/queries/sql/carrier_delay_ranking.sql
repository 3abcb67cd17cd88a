SELECT carrier_name, avg(delayed) AS pct_delayed FROM described_flights GROUP BY ALL
