WITH alone AS (
    SELECT *, CASE
        WHEN has_trip THEN 'ID_TAKEN'
        WHEN NOT has_route THEN 'UNKNOWN_ROUTE'
        WHEN NOT has_vehicle THEN 'UNKNOWN_VEHICLE'
        WHEN NOT has_driver THEN 'UNKNOWN_DRIVER'
        WHEN vehicle_id IN (SELECT vehicle_id FROM vehicle WHERE status != 'ACTIVE')
            THEN 'VEHICLE_NOT_ACTIVE'
        WHEN trip_id IS NULL OR length(trip_id) > 50 OR length(headsign) > 100 THEN 'BAD_VALUE'
    END AS fault
    FROM ${known_references}
    WHERE request_type = 'add_trip'
), judged AS (
    SELECT *, if(
        EXISTS (FROM alone AS other WHERE other.fault IS NULL
            AND other.trip_id = alone.trip_id AND other.request_id < alone.request_id),
        'ID_TAKEN', coalesce(fault, 'ACCEPTED')) AS outcome
    FROM alone
), added AS (
    SELECT request_id, route_id, vehicle_id, driver_id, trip_date, start_time, end_time,
        headsign AS trip_headsign, 'SCHEDULED' AS status
    FROM judged WHERE outcome = 'ACCEPTED'
)
SELECT * FROM (SELECT request_id, trip_id, outcome FROM judged) LEFT JOIN added USING (request_id)
