WITH judged AS (
    SELECT *, CASE
        WHEN NOT has_trip THEN 'UNKNOWN_TRIP'
        WHEN NOT has_stop THEN 'UNKNOWN_STOP'
        WHEN delay_minutes < 0 THEN 'NEGATIVE_MINUTES'
        WHEN stop_vt IS NOT NULL AND NOT has_platform THEN 'UNKNOWN_STOP_KEY'
        ELSE 'ACCEPTED'
    END AS outcome
    FROM ${known_references}
    WHERE request_type = 'report_delay'
), logged AS (
    SELECT request_id,
        (SELECT coalesce(max(delay_id), 0) FROM delay_log)
            + row_number() OVER (ORDER BY request_id) AS delay_id,
        (SELECT count(DISTINCT ticket.passenger_id) FROM ticket
            WHERE ticket.trip_id = judged.trip_id AND status = 'VALID') AS holders,
        format('Your trip is delayed by {} min. Reason: {}', delay_minutes, reason) AS message
    FROM judged WHERE outcome = 'ACCEPTED'
)
SELECT request_id, trip_id, outcome, delay_id, holders, 2 * holders AS notices, message
FROM judged LEFT JOIN logged USING (request_id)
