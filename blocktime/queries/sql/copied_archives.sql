SELECT
    archive_id, file_path, landed_at,
    first(archive_id) OVER (PARTITION BY payload ORDER BY landed_at, archive_id) AS original_id,
    count(*) OVER (PARTITION BY payload) AS times_landed
FROM flight_archives
WHERE payload[1:2] = 'PK'::BLOB
QUALIFY archive_id <> original_id
