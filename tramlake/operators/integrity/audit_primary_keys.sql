WITH keyed(table_name, key_value, content) AS (
    SELECT 'trip', trip_id, to_json(r) FROM trip AS r
    UNION ALL SELECT 'stop_time', stop_time_id, to_json(r) FROM stop_time AS r
    UNION ALL SELECT 'ticket', ticket_id, to_json(r) FROM ticket AS r
    UNION ALL SELECT 'delay_log', delay_id::TEXT, to_json(r) FROM delay_log AS r
    UNION ALL SELECT 'capacity_log', capacity_log_id::TEXT, to_json(r) FROM capacity_log AS r
    UNION ALL SELECT 'vehicle_log', vehicle_log_id::TEXT, to_json(r) FROM vehicle_log AS r
    UNION ALL SELECT 'ticket.payments', payment_id, to_json(r) FROM ${payments} AS r
    UNION ALL SELECT 'vehicle.fuel_logs', fuel_log_id::TEXT, to_json(r) FROM ${fuel_logs} AS r
    UNION ALL SELECT 'person.passes', pass_id, to_json(r) FROM ${passes} AS r
    UNION ALL SELECT 'person.discounts', passenger_discount_id::TEXT, to_json(r) FROM ${discounts} AS r
    UNION ALL SELECT 'person.complaints', complaint_id::TEXT, to_json(r) FROM ${complaints} AS r
    UNION ALL SELECT 'person.notifications', notification_id::TEXT, to_json(r) FROM ${notifications} AS r
    UNION ALL SELECT 'person.schedules', schedule_id::TEXT, to_json(r) FROM ${schedules} AS r
)
SELECT table_name, key_value, count(*) AS occurrences, count(DISTINCT content) AS versions
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
