WITH active AS (SELECT * FROM trip WHERE status IN ('SCHEDULED', 'IN_PROGRESS'))
SELECT trip_id, trip_date, start_time, end_time, status, trip_headsign, route_id, route_name,
    vehicle_id, registration_number, model AS vehicle_model, vehicle_type, driver_name,
    license_number
FROM active
JOIN route USING (route_id)
JOIN ${vehicle_info} USING (vehicle_id)
JOIN ${driver_info} USING (driver_id)
