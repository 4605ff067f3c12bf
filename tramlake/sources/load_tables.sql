SELECT 'code_list' AS table_name, count(*) AS row_count FROM code_list
UNION ALL SELECT 'stops', count(*) FROM stops
UNION ALL SELECT 'route', count(*) FROM route
UNION ALL SELECT 'vehicle', count(*) FROM vehicle
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'trip', count(*) FROM trip
UNION ALL SELECT 'stop_time', count(*) FROM stop_time
UNION ALL SELECT 'ticket', count(*) FROM ticket
UNION ALL SELECT 'delay_log', count(*) FROM delay_log
UNION ALL SELECT 'capacity_log', count(*) FROM capacity_log
UNION ALL SELECT 'vehicle_log', count(*) FROM vehicle_log
UNION ALL SELECT 'request_log', count(*) FROM request_log
UNION ALL SELECT 'transfers', count(*) FROM ${transfers}
UNION ALL SELECT 'shape_points', count(*) FROM ${shape_points}
UNION ALL SELECT 'fuel_logs', count(*) FROM ${fuel_logs}
UNION ALL SELECT 'passes', count(*) FROM ${passes}
UNION ALL SELECT 'discounts', count(*) FROM ${discounts}
UNION ALL SELECT 'complaints', count(*) FROM ${complaints}
UNION ALL SELECT 'notifications', count(*) FROM ${notifications}
UNION ALL SELECT 'schedules', count(*) FROM ${schedules}
UNION ALL SELECT 'payments', count(*) FROM ${payments}
