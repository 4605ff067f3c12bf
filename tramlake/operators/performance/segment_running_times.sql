WITH legs AS (
    SELECT trip_id, lag(stop_id) OVER calls AS from_stop_id, stop_id AS to_stop_id,
        (epoch_us(scheduled_at) - epoch_us(lag(scheduled_at) OVER calls)) / 1e6 AS planned,
        (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER calls)) / 1e6 AS observed
    FROM ${gps_schedule_adherence}
    WINDOW calls AS (PARTITION BY trip_id ORDER BY scheduled_at, stop_id)
)
SELECT route_id,
    if(isodow(trip_date) > 5, 'WEEKEND', 'WORKDAY') AS day_type,
    CASE
        WHEN floor(start_time / 3600) BETWEEN 7 AND 9 THEN 'MORNING_PEAK'
        WHEN floor(start_time / 3600) BETWEEN 10 AND 15 THEN 'MIDDAY'
        WHEN floor(start_time / 3600) BETWEEN 16 AND 18 THEN 'EVENING_PEAK'
        WHEN floor(start_time / 3600) BETWEEN 19 AND 22 THEN 'EVENING'
        ELSE 'OFF_PEAK'
    END AS time_slot,
    from_stop_id, to_stop_id, count(*) AS legs, count(*) FILTER (observed > planned) AS slow_legs,
    median(planned) AS median_planned_s, median(observed) AS median_observed_s
FROM legs JOIN trip USING (trip_id)
WHERE observed > 0
GROUP BY ALL
