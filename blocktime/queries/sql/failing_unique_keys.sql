WITH tested(table_name, column_name, value) AS (
    SELECT 'dim_airports', 'airport_sk', airport_sk FROM dim_airports
    UNION ALL SELECT 'dim_carriers', 'carrier_sk', carrier_sk FROM dim_carriers
    UNION ALL SELECT 'stg_airports', 'airport_code', airport_code FROM stage_airports
    UNION ALL SELECT 'stg_carriers', 'carrier_code', carrier_code FROM stage_carriers
    UNION ALL SELECT 'carriers_lookup', 'iata', iata FROM carriers_lookup
    WHERE extracted_at = (SELECT max(extracted_at) FROM carriers_lookup)
)
SELECT *, count(*) AS n_records FROM tested WHERE value IS NOT NULL GROUP BY ALL HAVING n_records > 1
