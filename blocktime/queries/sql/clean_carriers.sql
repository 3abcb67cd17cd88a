SELECT iata AS carrier_code, trim(name, ' ') AS carrier_name, trim(country, ' ') AS country, active
FROM carriers_lookup
WHERE iata <> '\N' AND extracted_at = (SELECT max(extracted_at) FROM carriers_lookup)
