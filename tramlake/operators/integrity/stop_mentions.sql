-- How often each table names each stop.
WITH mention(source, stop_id, stop_vt) AS (
    SELECT 'call', stop_id, stop_vt FROM stop_time
    UNION ALL SELECT 'transfer', to_stop_id, to_stop_vt FROM ${transfers}
    UNION ALL SELECT 'route', start_stop_id, start_stop_vt FROM route
    UNION ALL SELECT 'route', end_stop_id, end_stop_vt FROM route
    UNION ALL SELECT 'ticket', start_stop_id, start_stop_vt FROM ticket
    UNION ALL SELECT 'ticket', end_stop_id, end_stop_vt FROM ticket
    UNION ALL SELECT 'delay', stop_id, stop_vt FROM delay_log
    UNION ALL SELECT 'capacity', stop_id, stop_vt FROM capacity_log
    UNION ALL SELECT 'gps', current_stop_id, current_stop_vt FROM (SELECT DISTINCT * FROM vehicle_log)
    UNION ALL SELECT 'gps', next_stop_id, next_stop_vt FROM (SELECT DISTINCT * FROM vehicle_log)
)
SELECT stop_id, stop_vt, count(*) AS mentions, histogram(source) AS by_source
FROM mention
GROUP BY ALL
