SELECT stop_id, vehicle_type_id, stop_name, latitude, longitude, code_name AS zone_name
FROM stops LEFT JOIN code_list ON kind = 'zone' AND code_id = zone_id
