SELECT
    file_id, column_no, text AS raw_name,
    translate(text, ' ,;{}()=' || chr(10) || chr(9), '__________') AS clean_name,
    count(*) OVER (PARTITION BY file_id, lower(clean_name)) > 1 AS collides
FROM csv_fields
WHERE is_header AND text IS NOT NULL
