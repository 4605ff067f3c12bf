SELECT DISTINCT request_id, passenger_id,
    coalesce(passenger_id IN (SELECT passenger_id FROM ${passenger_active_passes}), false)
        AS has_active_pass
FROM request_log
WHERE request_type = 'check_pass'
