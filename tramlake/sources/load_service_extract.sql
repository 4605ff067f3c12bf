WITH parent AS (
    SELECT trip_id, CASE
        WHEN status NOT IN ('SCHEDULED', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED', 'DELAYED')
            THEN 'BAD_VALUE'
        WHEN route_id IN (SELECT route_id FROM route) AND vehicle_id IN (SELECT vehicle_id FROM vehicle)
            AND driver_id IN (SELECT driver_id FROM ${driver_info}) THEN 'LOADED'
        ELSE 'NO_PARENT'
    END AS verdict
    FROM trip
), child(table_name, trip_id, bad) AS (
    SELECT 'stop_time', trip_id, stop_sequence < 0 FROM stop_time
    UNION ALL SELECT 'ticket', trip_id,
        price < 0 OR status NOT IN ('VALID', 'USED', 'EXPIRED', 'CANCELLED', 'REFUNDED') FROM ticket
    UNION ALL SELECT 'delay_log', trip_id, delay_minutes < 0 FROM delay_log
    UNION ALL SELECT 'capacity_log', trip_id, passenger_count < 0 FROM capacity_log
)
SELECT 'trip' AS table_name, verdict AS outcome, count(*) AS row_count FROM parent GROUP BY ALL
UNION ALL
SELECT table_name, CASE
    WHEN bad THEN 'BAD_VALUE'
    WHEN verdict IS NULL THEN 'NO_PARENT'
    WHEN verdict = 'LOADED' THEN 'LOADED'
    ELSE 'PARENT_REJECTED'
END, count(*)
FROM child LEFT JOIN parent USING (trip_id)
GROUP BY ALL
