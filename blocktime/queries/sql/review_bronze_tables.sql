WITH counts AS (
    SELECT 'flights_raw' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM flights_raw) ON * EXCLUDE (row_count))
    UNION ALL SELECT 'airports_lookup', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM airports_lookup) ON * EXCLUDE (row_count))
    UNION ALL SELECT 'carriers_lookup', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM carriers_lookup) ON * EXCLUDE (row_count))
)
SELECT
    table_name,
    column_name,
    ordinal_position AS column_no,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(data_type, ' ', 1)) END
        AS data_type,
    row_count,
    row_count - value AS null_count
FROM (SELECT * RENAME (name AS column_name) FROM counts)
JOIN information_schema.columns USING (table_name, column_name)
