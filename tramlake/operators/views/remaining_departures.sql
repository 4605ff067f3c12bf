SELECT trip.*, route_name, stop_id, stop_vt, stop_sequence, arrival_time, departure_time
FROM route JOIN trip USING (route_id) JOIN stop_time USING (trip_id)
WHERE trip_date = DATE '2024-03-15' AND departure_time >= 43200
    AND status IN ('SCHEDULED', 'IN_PROGRESS')
