-- One row per entry of vehicle.fuel_logs.
SELECT vehicle_id, unnest(entry)
FROM (SELECT vehicle_id, unnest(fuel_logs) AS entry FROM vehicle)
WHERE entry IS NOT NULL
