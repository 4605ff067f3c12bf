WITH fix AS (SELECT DISTINCT * FROM vehicle_log),
pointer(table_name, column_name, row_key, target, id, type) AS (
    SELECT 'stops', 'transfers.to_stop_id', stop_id, 'stop', to_stop_id, to_stop_vt FROM ${transfers}
    UNION ALL SELECT 'route', 'agency_id', route_id, 'agency', agency_id::TEXT, 0 FROM route
    UNION ALL SELECT 'route', 'start_stop_id', route_id, 'stop', start_stop_id, start_stop_vt FROM route
    UNION ALL SELECT 'route', 'end_stop_id', route_id, 'stop', end_stop_id, end_stop_vt FROM route
    UNION ALL SELECT 'person', 'discounts.officer_id', person_id, 'OFFICER', officer_id, 0 FROM ${discounts}
    UNION ALL SELECT 'person', 'complaints.trip_id', person_id, 'trip', trip_id, 0 FROM ${complaints}
    UNION ALL SELECT 'person', 'notifications.trip_id', person_id, 'trip', trip_id, 0 FROM ${notifications}
    UNION ALL SELECT 'person', 'schedules.trip_id', person_id, 'trip', trip_id, 0 FROM ${schedules}
    UNION ALL SELECT 'trip', 'route_id', trip_id, 'route', route_id, 0 FROM trip
    UNION ALL SELECT 'trip', 'vehicle_id', trip_id, 'vehicle', vehicle_id, 0 FROM trip
    UNION ALL SELECT 'trip', 'driver_id', trip_id, 'DRIVER', driver_id, 0 FROM trip
    UNION ALL SELECT 'trip', 'shape_id', trip_id, 'shape', shape_id, 0 FROM trip
    UNION ALL SELECT 'trip', 'vehicle_type_id', trip_id, 'vehicle_type', vehicle_type_id::TEXT, 0 FROM trip
    UNION ALL SELECT 'stop_time', 'trip_id', stop_time_id, 'trip', trip_id, 0 FROM stop_time
    UNION ALL SELECT 'stop_time', 'stop_id', stop_time_id, 'stop', stop_id, stop_vt FROM stop_time
    UNION ALL SELECT 'ticket', 'passenger_id', ticket_id, 'PASSENGER', passenger_id, 0 FROM ticket
    UNION ALL SELECT 'ticket', 'trip_id', ticket_id, 'trip', trip_id, 0 FROM ticket
    UNION ALL SELECT 'ticket', 'ticket_type_id', ticket_id, 'ticket_type', ticket_type_id::TEXT, 0 FROM ticket
    UNION ALL SELECT 'ticket', 'fare_rule_id', ticket_id, 'fare_rule', fare_rule_id::TEXT, 0 FROM ticket
    UNION ALL SELECT 'ticket', 'discount_id', ticket_id, 'discount', discount_id::TEXT, 0 FROM ticket
    UNION ALL SELECT 'ticket', 'start_stop_id', ticket_id, 'stop', start_stop_id, start_stop_vt FROM ticket
    UNION ALL SELECT 'ticket', 'end_stop_id', ticket_id, 'stop', end_stop_id, end_stop_vt FROM ticket
    UNION ALL SELECT 'delay_log', 'trip_id', delay_id::TEXT, 'trip', trip_id, 0 FROM delay_log
    UNION ALL SELECT 'delay_log', 'stop_id', delay_id::TEXT, 'stop', stop_id, stop_vt FROM delay_log
    UNION ALL SELECT 'capacity_log', 'trip_id', capacity_log_id::TEXT, 'trip', trip_id, 0 FROM capacity_log
    UNION ALL SELECT 'capacity_log', 'vehicle_id', capacity_log_id::TEXT, 'vehicle', vehicle_id, 0 FROM capacity_log
    UNION ALL SELECT 'capacity_log', 'stop_id', capacity_log_id::TEXT, 'stop', stop_id, stop_vt FROM capacity_log
    UNION ALL SELECT 'vehicle_log', 'vehicle_id', vehicle_log_id::TEXT, 'vehicle', vehicle_id, 0 FROM fix
    UNION ALL SELECT 'vehicle_log', 'trip_id', vehicle_log_id::TEXT, 'trip', trip_id, 0 FROM fix
    UNION ALL SELECT 'vehicle_log', 'current_stop_id', vehicle_log_id::TEXT, 'stop', current_stop_id, current_stop_vt FROM fix
    UNION ALL SELECT 'vehicle_log', 'next_stop_id', vehicle_log_id::TEXT, 'stop', next_stop_id, next_stop_vt FROM fix
)
SELECT * FROM ${dangling_pointers}
