WITH holder AS (SELECT DISTINCT trip_id, passenger_id FROM ticket WHERE status = 'VALID')
SELECT delay_id AS delay_log_id, passenger_id, trip_id,
    format('The trip is {} min. late. Reason: {}', delay_minutes, delay_reason) AS message,
    'DELAY' AS notification_type, 'PENDING' AS status, TIMESTAMP '2024-03-15 12:00:00' AS sent_time
FROM delay_log JOIN holder USING (trip_id)
