SELECT airport_code, 1 + count(*) AS version_count FROM dim_airports WHERE NOT is_current GROUP BY airport_code
