WITH pointer(table_name, column_name, row_key, target, id, type) AS (
    SELECT 'stops', 'zone_id', stop_id, 'zone', zone_id::TEXT, 0 FROM stops
    UNION ALL SELECT 'stops', 'vehicle_type_id', stop_id, 'vehicle_type', vehicle_type_id::TEXT, 0 FROM stops
    UNION ALL SELECT 'route', 'vehicle_type_id', route_id, 'vehicle_type', vehicle_type_id::TEXT, 0 FROM route
    UNION ALL SELECT 'vehicle', 'vehicle_type_id', vehicle_id, 'vehicle_type', vehicle_type_id::TEXT, 0 FROM vehicle
    UNION ALL SELECT 'person', 'passes.zone_id', person_id, 'zone', zone_id::TEXT, 0 FROM ${passes}
    UNION ALL SELECT 'person', 'discounts.discount_id', person_id, 'discount', discount_id::TEXT, 0 FROM ${discounts}
    UNION ALL SELECT 'person', 'notifications.delay_log_id', person_id, 'delay', delay_log_id::TEXT, 0 FROM ${notifications}
    UNION ALL SELECT 'person', 'schedules.shift_id', person_id, 'shift', shift_id::TEXT, 0 FROM ${schedules}
    UNION ALL SELECT 'stop_time', 'vehicle_type_id', stop_time_id, 'vehicle_type', vehicle_type_id::TEXT, 0 FROM stop_time
)
SELECT * FROM ${dangling_pointers}
