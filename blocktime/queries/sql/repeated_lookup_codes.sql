WITH listings AS (
    SELECT 'airports' AS lookup_name, extracted_at, iata AS code, airport_id AS entity_id
    FROM airports_lookup WHERE type = 'airport'
    UNION ALL
    SELECT 'carriers', extracted_at, iata, airline_id FROM carriers_lookup
)
SELECT lookup_name, extracted_at, code, count(*) AS n_records, count(DISTINCT entity_id) AS n_entities
FROM listings
WHERE code <> '\N'
GROUP BY ALL
HAVING n_records > 1
