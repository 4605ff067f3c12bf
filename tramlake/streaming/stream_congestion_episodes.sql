WITH jam AS (
    SELECT *, recorded_at - lag(recorded_at) OVER (
        PARTITION BY vehicle_id, trip_id ORDER BY recorded_at) AS silence
    FROM (SELECT DISTINCT * FROM vehicle_log)
    WHERE congestion_level IN ('CONGESTION', 'SEVERE_CONGESTION')
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 10 MINUTE) OVER (
        PARTITION BY vehicle_id, trip_id ORDER BY recorded_at) AS episode
    FROM jam
)
SELECT vehicle_id, trip_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
    count(*) AS readings, count(*) FILTER (congestion_level = 'SEVERE_CONGESTION') AS severe_readings,
    avg(speed_kmh) AS avg_speed_kmh
FROM numbered
GROUP BY vehicle_id, trip_id, episode
