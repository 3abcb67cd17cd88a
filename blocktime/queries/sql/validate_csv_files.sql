WITH headers AS (
    SELECT file_id, count(*) AS width, (29 - count(DISTINCT column_name))::INT AS missing_columns
    FROM csv_fields LEFT JOIN record_columns ON lower(text) = column_name
    WHERE is_header
    GROUP BY file_id
), lines AS (
    SELECT
        file_id,
        count(*) AS found,
        count(text) FILTER (
            CASE data_type WHEN 'INTEGER' THEN as_int IS NULL WHEN 'DOUBLE' THEN as_double IS NULL WHEN 'DATE' THEN as_date IS NULL END
        ) AS bad_values
    FROM csv_values LEFT JOIN record_columns USING (column_name)
    GROUP BY file_id, line_no
)
SELECT
    file_id,
    missing_columns,
    count(found) AS data_lines,
    count(*) FILTER (found <> width) AS wrong_width_lines,
    count(*) FILTER (found = width AND bad_values > 0) AS bad_value_lines,
    count(*) FILTER (found = width AND bad_values = 0) AS good_lines
FROM headers LEFT JOIN lines USING (file_id)
GROUP BY ALL
