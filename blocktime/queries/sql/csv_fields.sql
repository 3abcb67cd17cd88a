-- Every field of every line of the flight files, null where it is empty.
WITH split AS (
    SELECT
        file_id, line_no, line_text = '' AS is_empty,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_extract_all(if(is_header, ltrim(line_text, chr(65279)), line_text) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM flight_csv_lines
)
SELECT
    file_id, line_no, is_header, column_no::INT AS column_no,
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS text
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no FROM split)
WHERE is_header OR NOT is_empty
