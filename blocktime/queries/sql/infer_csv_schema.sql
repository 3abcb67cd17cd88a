SELECT
    file_id,
    column_no,
    raw_name AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) FILTER (regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE].*)?')) THEN 'double'
        WHEN count(as_date) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS value_count
FROM sanitize_columns LEFT JOIN csv_values USING (file_id, column_no)
GROUP BY file_id, column_no, raw_name
