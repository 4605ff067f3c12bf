SELECT stop_id, stop_name, latitude, longitude, zone_name, route_id, route_name, trip_id, trip_date,
    trip_headsign, direction_id, stop_sequence, arrival_time, departure_time,
    (SELECT code_name FROM code_list
        WHERE kind = 'vehicle_type' AND code_id = departure.vehicle_type_id) AS vehicle_type,
    registration_number, departure.status AS trip_status,
    (departure_time - 43200) / 60 AS minutes_until_departure,
    stop_vt IS NOT DISTINCT FROM platform.vehicle_type_id AS same_type
FROM ${remaining_departures} AS departure
JOIN vehicle USING (vehicle_id)
JOIN ${stop_info} AS platform USING (stop_id)
