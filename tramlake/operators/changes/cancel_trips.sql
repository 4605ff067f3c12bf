WITH holder AS (SELECT DISTINCT trip_id, passenger_id FROM ticket WHERE status = 'VALID')
SELECT request_id, holder.passenger_id, trip_id,
    format('Your trip has been cancelled. Reason: {}', reason) AS message,
    'CANCELLATION' AS notification_type, 'PENDING' AS status,
    TIMESTAMP '2024-03-15 12:00:00' AS sent_time
FROM ${known_references} JOIN holder USING (trip_id)
WHERE request_type = 'cancel_trip' AND has_trip
