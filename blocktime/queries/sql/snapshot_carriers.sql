WITH changes AS (
    SELECT now.*
    FROM listed_carriers now
    ASOF LEFT JOIN listed_carriers was ON now.carrier_code = was.carrier_code AND now.extracted_at > was.extracted_at
    WHERE was.carrier_code IS NULL
        OR now.carrier_name IS DISTINCT FROM was.carrier_name
        OR now.country IS DISTINCT FROM was.country
        OR now.active IS DISTINCT FROM was.active
)
SELECT opened.* RENAME (extracted_at AS valid_from), closed.extracted_at AS valid_to
FROM changes opened
ASOF LEFT JOIN changes closed ON opened.carrier_code = closed.carrier_code AND opened.extracted_at < closed.extracted_at
