WITH details AS (
    SELECT 'airports' AS lookup_name, airport_code AS code, valid_from, valid_to, attribute, value
    FROM snapshot_airports UNPIVOT INCLUDE NULLS (value FOR attribute IN (airport_name, city, country, timezone))
    UNION ALL
    SELECT 'carriers', carrier_code, valid_from, valid_to, attribute, value
    FROM snapshot_carriers UNPIVOT INCLUDE NULLS (value FOR attribute IN (carrier_name, country, active))
)
SELECT lookup_name, code, opened.valid_from AS changed_at, attribute, closed.value AS old_value, opened.value AS new_value
FROM details closed JOIN details opened USING (lookup_name, code, attribute)
WHERE closed.valid_to = opened.valid_from AND closed.value IS DISTINCT FROM opened.value
