SELECT
    *,
    epoch(fl_date) / 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves,
    crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arrival_clock,
    arrival_clock + 1440 * ceil((leaves + crs_elapsed_time - 720 - arrival_clock) / 1440) AS arrives
FROM stage_flights
