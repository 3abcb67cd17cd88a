SELECT airport_code, airport_name, city, country, timezone
FROM snapshot_airports
WHERE airport_code = 'QXH' AND valid_to IS NULL
