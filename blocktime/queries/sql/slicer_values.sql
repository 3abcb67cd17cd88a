SELECT 'flight_month' AS slicer, flight_month::VARCHAR AS slicer_value FROM completed_flights
UNION SELECT 'carrier_name', carrier_name FROM dim_carriers
