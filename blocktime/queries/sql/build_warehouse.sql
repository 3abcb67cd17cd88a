SELECT 'stg_flights' AS model_name, 'silver' AS layer, 'view' AS kind, count(*) AS row_count FROM stage_flights
UNION ALL SELECT 'stg_flights_completed', 'silver', 'view', count(*) FROM completed_flights
UNION ALL SELECT 'stg_flights_cancelled_diverted', 'silver', 'view', count(*) FROM disrupted_flights
UNION ALL SELECT 'stg_airports', 'silver', 'view', count(*) FROM stage_airports
UNION ALL SELECT 'stg_carriers', 'silver', 'view', count(*) FROM stage_carriers
UNION ALL SELECT 'airports_snapshot', 'silver', 'table', count(*) FROM snapshot_airports
UNION ALL SELECT 'carriers_snapshot', 'silver', 'table', count(*) FROM snapshot_carriers
UNION ALL SELECT 'int_flights_enriched', 'silver', 'table', count(*) FROM enrich_flights
UNION ALL SELECT 'dim_airports', 'gold', 'table', count(*) FROM dim_airports
UNION ALL SELECT 'dim_carriers', 'gold', 'table', count(*) FROM dim_carriers
UNION ALL SELECT 'fct_flights', 'gold', 'table', count(*) FROM build_fact
UNION ALL SELECT 'agg_carrier_monthly_performance', 'gold', 'table', count(*) FROM carrier_monthly_performance
UNION ALL SELECT 'agg_route_delay_trends', 'gold', 'table', count(*) FROM route_delay_trends
