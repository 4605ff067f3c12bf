WITH due AS (
    SELECT trip_id, stop_id,
        min(trip_date + if(arrival_time < start_time, 1, 0) + to_seconds(arrival_time)) AS scheduled_at
    FROM stop_time JOIN trip USING (trip_id)
    WHERE arrival_time IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY ALL
), seen AS (
    SELECT *, (SELECT min(recorded_at) FROM vehicle_log
        WHERE vehicle_log.trip_id = due.trip_id AND current_stop_id = stop_id) AS observed_at
    FROM due
)
SELECT *, (epoch_us(observed_at) - epoch_us(scheduled_at)) / 1e6 AS deviation_s,
    (SELECT delay_minutes FROM delay_log
        WHERE delay_log.trip_id = seen.trip_id AND reported_time <= observed_at
        ORDER BY reported_time DESC, delay_id DESC LIMIT 1) AS reported_delay_minutes
FROM seen
