WITH judged AS (
    SELECT DISTINCT trip_id, CASE
        WHEN NOT has_trip THEN 'UNKNOWN'
        WHEN trip_id IN (SELECT trip_id FROM ticket UNION SELECT trip_id FROM ${complaints})
            THEN 'BLOCKED'
        ELSE 'DELETED'
    END AS outcome
    FROM ${known_references}
    WHERE request_type = 'delete_trip' AND trip_id IS NOT NULL
), notice AS (
    SELECT unnest(list_distinct([sent.trip_id, delay_log.trip_id])) AS about
    FROM ${notifications} AS sent LEFT JOIN delay_log ON delay_id = delay_log_id
)
SELECT trip_id, outcome,
    (SELECT count(*) FROM stop_time AS r WHERE r.trip_id = gone) AS stop_times,
    (SELECT count(*) FROM delay_log AS r WHERE r.trip_id = gone) AS delay_rows,
    (SELECT count(*) FROM capacity_log AS r WHERE r.trip_id = gone) AS capacity_rows,
    (SELECT count(DISTINCT vehicle_log_id) FROM vehicle_log AS r WHERE r.trip_id = gone) AS gps_rows,
    (SELECT count(*) FROM ${schedules} AS r WHERE r.trip_id = gone) AS roster_entries,
    (SELECT count(*) FROM notice WHERE about = gone) AS notifications_cleared
FROM (SELECT *, if(outcome = 'DELETED', trip_id, NULL) AS gone FROM judged)
