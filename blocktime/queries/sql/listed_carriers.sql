-- One airline per code and extract.
SELECT DISTINCT ON (iata, extracted_at)
    iata AS carrier_code, trim(name, ' ') AS carrier_name, trim(country, ' ') AS country, active, extracted_at
FROM carriers_lookup
WHERE iata <> '\N'
ORDER BY active IS DISTINCT FROM 'Y', 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
