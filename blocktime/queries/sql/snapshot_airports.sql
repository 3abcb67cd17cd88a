WITH winners AS (
    SELECT DISTINCT ON (airport_code, extracted_at) * EXCLUDE (airport_id) FROM listed_airports ORDER BY airport_id
), changes AS (
    SELECT now.*
    FROM winners now
    ASOF LEFT JOIN winners was ON now.airport_code = was.airport_code AND now.extracted_at > was.extracted_at
    WHERE was.airport_code IS NULL
        OR now.airport_name IS DISTINCT FROM was.airport_name
        OR now.city IS DISTINCT FROM was.city
        OR now.country IS DISTINCT FROM was.country
        OR now.timezone IS DISTINCT FROM was.timezone
)
SELECT opened.* RENAME (extracted_at AS valid_from), closed.extracted_at AS valid_to
FROM changes opened
ASOF LEFT JOIN changes closed ON opened.airport_code = closed.airport_code AND opened.extracted_at < closed.extracted_at
