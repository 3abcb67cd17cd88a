WITH records AS (
    SELECT file_id, map_from_entries(list((column_name, cells)) FILTER (data_type IS NOT NULL)) AS field
    FROM csv_values cells
    LEFT JOIN record_columns USING (column_name)
    GROUP BY file_id, line_no
)
SELECT
    file_id,
    field['year'].as_int AS year,
    field['quarter'].as_int AS quarter,
    field['month'].as_int AS month,
    field['dayofmonth'].as_int AS dayofmonth,
    field['dayofweek'].as_int AS dayofweek,
    field['flightdate'].as_date AS flightdate,
    field['reporting_airline'].text AS reporting_airline,
    field['tail_number'].text AS tail_number,
    field['flight_number_reporting_airline'].as_int AS flight_number_reporting_airline,
    field['origin'].text AS origin,
    field['dest'].text AS dest,
    field['crsdeptime'].as_int AS crsdeptime,
    field['deptime'].as_int AS deptime,
    field['depdelay'].as_double AS depdelay,
    field['crsarrtime'].as_int AS crsarrtime,
    field['arrtime'].as_int AS arrtime,
    field['arrdelay'].as_double AS arrdelay,
    field['cancelled'].as_double AS cancelled,
    field['cancellationcode'].text AS cancellationcode,
    field['diverted'].as_double AS diverted,
    field['crselapsedtime'].as_double AS crselapsedtime,
    field['actualelapsedtime'].as_double AS actualelapsedtime,
    field['airtime'].as_double AS airtime,
    field['distance'].as_double AS distance,
    field['carrierdelay'].as_double AS carrierdelay,
    field['weatherdelay'].as_double AS weatherdelay,
    field['nasdelay'].as_double AS nasdelay,
    field['securitydelay'].as_double AS securitydelay,
    field['lateaircraftdelay'].as_double AS lateaircraftdelay
FROM records
