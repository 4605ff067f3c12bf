WITH asked AS (
    SELECT DISTINCT request_id, trip_id FROM request_log WHERE request_type = 'complete_trip'
), judged AS (
    SELECT request_id, trip_id, status, end_time, CASE
        WHEN route_id IS NULL THEN 'UNKNOWN_TRIP'
        WHEN status = 'IN_PROGRESS' AND request_id = min(request_id) OVER (PARTITION BY trip_id)
            THEN 'ACCEPTED'
        ELSE 'NOT_IN_PROGRESS'
    END AS outcome
    FROM asked LEFT JOIN trip USING (trip_id)
)
SELECT request_id, trip_id, outcome,
    (SELECT count(*) FROM ticket WHERE outcome = 'ACCEPTED'
        AND ticket.trip_id = judged.trip_id AND ticket.status = 'VALID') AS tickets_used,
    if(status = 'IN_PROGRESS', 'COMPLETED', status) AS trip_status,
    if(status = 'IN_PROGRESS', 43200, end_time) AS end_time
FROM judged
