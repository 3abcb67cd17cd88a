WITH payloads AS (
    SELECT 'flight_archives' AS source_table, archive_id AS payload_id, 200 AS http_status, payload FROM flight_archives
    UNION ALL SELECT 'lookup_downloads', download_id, http_status, payload FROM lookup_downloads
)
SELECT
    source_table,
    payload_id,
    ifnull(octet_length(payload), 0) AS size_bytes,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN head LIKE 'PK%' THEN 'zip'
        WHEN head LIKE '%<!DOCTYPE%' OR head ILIKE '%<html%' THEN 'html'
        ELSE 'data'
    END AS kind
FROM (SELECT *, payload[1:200]::VARCHAR AS head FROM payloads)
