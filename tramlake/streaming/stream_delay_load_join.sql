SELECT delay_id, capacity_log_id, trip_id, reported_time, recorded_time, delay_minutes,
    passenger_count, delay_minutes::BIGINT * passenger_count AS passenger_minutes
FROM delay_log JOIN capacity_log USING (trip_id)
WHERE abs(epoch_us(reported_time) - epoch_us(recorded_time)) <= 300000000
