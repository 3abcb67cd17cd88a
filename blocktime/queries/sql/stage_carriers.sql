SELECT * EXCLUDE (extracted_at)
FROM listed_carriers
WHERE extracted_at = (SELECT max(extracted_at) FROM carriers_lookup)
