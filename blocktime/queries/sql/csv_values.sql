-- Every field after a header, with its column's name and as each type that it fits.
SELECT
    file_id, cells.line_no, column_no, lower(header.text) AS column_name, cells.text,
    if(regexp_full_match(cells.text, '[+-]?\d+'), try_cast(cells.text AS BIGINT), NULL) AS as_bigint,
    try_cast(as_bigint AS INT) AS as_int,
    if(regexp_full_match(cells.text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(cells.text AS DOUBLE), NULL) AS as_double,
    if(regexp_full_match(cells.text, '\d{4}-\d\d-\d\d'), try_cast(cells.text AS DATE), NULL) AS as_date
FROM (FROM csv_fields WHERE NOT is_header) cells
LEFT JOIN (FROM csv_fields WHERE is_header) header USING (file_id, column_no)
