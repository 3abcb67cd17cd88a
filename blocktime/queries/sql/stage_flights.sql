SELECT
    flight_id,
    year AS flight_year,
    quarter AS flight_quarter,
    month AS flight_month,
    dayofmonth AS day_of_month,
    dayofweek AS day_of_week,
    flightdate AS fl_date,
    trim(reporting_airline, ' ') AS carrier_code,
    trim(tail_number, ' ') AS tail_number,
    flight_number_reporting_airline AS flight_number,
    trim(origin, ' ') AS origin,
    trim(dest, ' ') AS dest,
    crsdeptime AS crs_dep_time,
    deptime AS dep_time,
    depdelay AS dep_delay,
    crsarrtime AS crs_arr_time,
    arrtime AS arr_time,
    arrdelay AS arr_delay,
    cancelled <> 0 AS cancelled,
    trim(cancellationcode, ' ') AS cancellation_code,
    diverted <> 0 AS diverted,
    crselapsedtime AS crs_elapsed_time,
    actualelapsedtime AS actual_elapsed_time,
    airtime AS air_time,
    distance,
    ifnull(carrierdelay, 0) AS carrier_delay,
    ifnull(weatherdelay, 0) AS weather_delay,
    ifnull(nasdelay, 0) AS nas_delay,
    ifnull(securitydelay, 0) AS security_delay,
    ifnull(lateaircraftdelay, 0) AS late_aircraft_delay
FROM flights_raw
WHERE fl_date IS NOT NULL AND carrier_code IS NOT NULL
