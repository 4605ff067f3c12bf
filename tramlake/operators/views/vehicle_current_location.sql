WITH newest AS (
    SELECT vehicle_log.*, route_name
    FROM vehicle_log JOIN trip USING (trip_id) JOIN route USING (route_id)
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_log.vehicle_id ORDER BY recorded_at DESC, vehicle_log_id DESC) = 1
)
SELECT vehicle_id, registration_number, vehicle_type, vehicle_status, trip_id, route_name, latitude,
    longitude, speed_kmh, occupancy_status, congestion_level,
    (SELECT stop_name FROM stops
        WHERE stop_id = current_stop_id AND vehicle_type_id = current_stop_vt) AS current_stop,
    (SELECT stop_name FROM stops
        WHERE stop_id = next_stop_id AND vehicle_type_id = next_stop_vt) AS next_stop,
    distance_to_next_stop_m, recorded_at
FROM newest JOIN ${vehicle_info} USING (vehicle_id)
