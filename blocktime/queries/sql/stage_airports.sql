SELECT * EXCLUDE (airport_id, extracted_at)
FROM listed_airports
WHERE extracted_at = (SELECT max(extracted_at) FROM airports_lookup)
