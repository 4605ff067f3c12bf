WITH asked AS (
    SELECT DISTINCT vehicle_id, has_vehicle,
        (SELECT count(*) FROM trip WHERE has_vehicle AND trip.vehicle_id = request.vehicle_id
            AND status IN ('SCHEDULED', 'IN_PROGRESS')) AS active_trips
    FROM ${known_references} AS request
    WHERE request_type = 'delete_vehicle' AND vehicle_id IS NOT NULL
), used AS (
    SELECT vehicle_id FROM trip
    UNION SELECT vehicle_id FROM capacity_log
    UNION SELECT vehicle_id FROM vehicle_log
    UNION SELECT vehicle_id FROM ${fuel_logs}
)
SELECT vehicle_id, CASE
    WHEN NOT has_vehicle THEN 'UNKNOWN'
    WHEN active_trips > 0 THEN 'ACTIVE_TRIPS'
    WHEN vehicle_id IN (FROM used) THEN 'IN_USE'
    ELSE 'DELETED'
END AS outcome, active_trips
FROM asked
