WITH platform AS (SELECT *, vehicle_type_id AS stop_vt FROM ${stop_info})
SELECT route_id, route_name, trip_id, trip_date, direction_id, stop_id, stop_name, latitude,
    longitude, stop_sequence, arrival_time, departure_time, zone_name
FROM route
JOIN trip USING (route_id)
JOIN stop_time USING (trip_id)
JOIN platform USING (stop_id, stop_vt)
