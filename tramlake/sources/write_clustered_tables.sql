WITH stored(table_name, lookup) AS (
    SELECT 'trip', status FROM trip
    UNION ALL SELECT 'stop_time', trip_id FROM stop_time
    UNION ALL SELECT 'vehicle_log', vehicle_id FROM vehicle_log
    UNION ALL SELECT 'ticket', passenger_id FROM ticket
    UNION ALL SELECT 'stops', stop_id FROM stops
    UNION ALL SELECT 'schedules', person_id FROM ${schedules}
    UNION ALL SELECT 'notifications', person_id FROM ${notifications}
), written AS (
    SELECT unnest(['trip', 'stop_time', 'vehicle_log', 'ticket', 'stops', 'schedules', 'notifications'])
        AS table_name
)
SELECT written.table_name, count(stored.table_name) AS row_count,
    count(DISTINCT lookup) AS distinct_keys, min(lookup) AS min_key, max(lookup) AS max_key
FROM written LEFT JOIN stored ON stored.table_name = written.table_name
GROUP BY ALL
