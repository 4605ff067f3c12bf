SELECT trip_id, vehicle_id, vehicle.status AS vehicle_status,
    if(vehicle.status != 'ACTIVE', 'VEHICLE_NOT_ACTIVE', 'ACCEPTED') AS outcome
FROM trip LEFT JOIN vehicle USING (vehicle_id)
