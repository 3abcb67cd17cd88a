SELECT airport_code, airport_name, city, valid_from, valid_to FROM snapshot_airports WHERE airport_code = 'QXH'
