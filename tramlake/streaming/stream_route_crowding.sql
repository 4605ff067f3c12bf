WITH reading AS (
    SELECT route_id, time_bucket(INTERVAL 15 MINUTE, recorded_time) AS window_start,
        100 * passenger_count::BIGINT / capacity AS occupancy
    FROM trip JOIN vehicle USING (vehicle_id) JOIN capacity_log USING (trip_id)
    WHERE capacity > 0 AND recorded_time IS NOT NULL AND passenger_count IS NOT NULL
), quarter AS (
    SELECT route_id, window_start, count(*) AS readings, round(favg(occupancy), 12) AS avg_occupancy_pct,
        max(occupancy) AS max_occupancy_pct, count(*) FILTER (occupancy > 85) AS overcrowded_readings
    FROM reading
    GROUP BY ALL
)
SELECT *,
    CASE WHEN avg_occupancy_pct > 90 THEN 'URGENT' WHEN avg_occupancy_pct > 75 THEN 'RECOMMENDED'
        WHEN avg_occupancy_pct > 60 THEN 'MONITOR' ELSE 'OK' END AS recommendation
FROM quarter
