WITH text_value(table_name, column_name, row_key, content, longest) AS (
    SELECT 'stops', 'stop_id', stop_id, stop_id, 50 FROM stops
    UNION ALL SELECT 'stops', 'stop_name', stop_id, stop_name, 100 FROM stops
    UNION ALL SELECT 'route', 'route_id', route_id, route_id, 50 FROM route
    UNION ALL SELECT 'route', 'route_name', route_id, route_name, 100 FROM route
    UNION ALL SELECT 'vehicle', 'vehicle_id', vehicle_id, vehicle_id, 50 FROM vehicle
    UNION ALL SELECT 'vehicle', 'registration_number', vehicle_id, registration_number, 30 FROM vehicle
    UNION ALL SELECT 'vehicle', 'model', vehicle_id, model, 100 FROM vehicle
    UNION ALL SELECT 'vehicle', 'manufacturer', vehicle_id, manufacturer, 100 FROM vehicle
    UNION ALL SELECT 'person', 'person_id', person_id, person_id, 50 FROM person
    UNION ALL SELECT 'person', 'first_name', person_id, first_name, 50 FROM person
    UNION ALL SELECT 'person', 'last_name', person_id, last_name, 50 FROM person
    UNION ALL SELECT 'person', 'email', person_id, email, 100 FROM person
    UNION ALL SELECT 'person', 'phone', person_id, phone, 30 FROM person
    UNION ALL SELECT 'person', 'license_number', person_id, license_number, 50 FROM person
    UNION ALL SELECT 'trip', 'trip_id', trip_id, trip_id, 50 FROM trip
    UNION ALL SELECT 'trip', 'trip_headsign', trip_id, trip_headsign, 100 FROM trip
    UNION ALL SELECT 'stop_time', 'stop_time_id', stop_time_id, stop_time_id, 50 FROM stop_time
    UNION ALL SELECT 'ticket', 'ticket_id', ticket_id, ticket_id, 50 FROM ticket
), absent(table_name, column_name, row_key) AS (
    SELECT 'person', 'license_number', person_id FROM person
    WHERE person_role = 'DRIVER' AND license_number IS NULL
    UNION ALL SELECT 'person', 'passes.pass_id', person_id FROM ${passes} WHERE pass_id IS NULL
    UNION ALL SELECT 'person', 'complaints.trip_id', person_id FROM ${complaints} WHERE trip_id IS NULL
    UNION ALL SELECT 'person', 'schedules.trip_id', person_id FROM ${schedules} WHERE trip_id IS NULL
    UNION ALL SELECT 'person', 'schedules.shift_id', person_id FROM ${schedules} WHERE shift_id IS NULL
    UNION ALL SELECT 'ticket', 'payments.payment_id', ticket_id FROM ${payments} WHERE payment_id IS NULL
    UNION ALL SELECT 'ticket', 'payments.amount', ticket_id FROM ${payments} WHERE amount IS NULL
)
SELECT table_name, column_name, 'TOO_LONG' AS rule, row_key, count(*) AS violations
FROM text_value WHERE length(content) > longest GROUP BY ALL
UNION ALL SELECT table_name, column_name, 'MISSING', row_key, count(*) FROM absent GROUP BY ALL
