-- Reads a relation named pointer. Targets other than stops have 0 for a type.
WITH existing(target, id, type) AS (
    SELECT kind, code_id::TEXT, 0 FROM code_list
    UNION ALL SELECT person_role, person_id, 0 FROM person
    UNION ALL SELECT 'stop', stop_id, vehicle_type_id FROM stops
    UNION ALL SELECT 'route', route_id, 0 FROM route
    UNION ALL SELECT 'shape', shape_id, 0 FROM ${shape_points}
    UNION ALL SELECT 'vehicle', vehicle_id, 0 FROM vehicle
    UNION ALL SELECT 'trip', trip_id, 0 FROM trip
    UNION ALL SELECT 'delay', delay_id::TEXT, 0 FROM delay_log
)
SELECT table_name, column_name, row_key, count(*) AS violations
FROM pointer ANTI JOIN existing USING (target, id, type)
WHERE id IS NOT NULL AND type IS NOT NULL
GROUP BY ALL
