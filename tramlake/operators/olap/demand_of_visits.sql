-- Reads a relation named visit, with a call's stop, trip, departure and the demand credited to it.
WITH cell AS (
    SELECT grouping(stop_id, stop_name, month, hour, day_type) AS grouping_id,
        stop_id, stop_name, month, hour, day_type, count(DISTINCT trip_id) AS trips,
        coalesce(sum(boardings), 0)::BIGINT AS boarded, sum(load_sum) / sum(load_values) AS mean_load
    FROM (SELECT *, floor(departure_time / 3600)::INT AS hour FROM visit)
    JOIN ${trip_calendar} USING (trip_id)
    GROUP BY CUBE (stop_id, stop_name, month, hour, day_type)
)
SELECT grouping_id, stop_id, stop_name, month, hour AS hour_of_day, day_type,
    trips AS total_trips_through, boarded AS total_boardings, mean_load AS avg_passengers_at_stop,
    CASE WHEN trips < 5 AND boarded > 100 THEN 'NEW ROUTE NEEDED'
        WHEN trips BETWEEN 5 AND 10 AND mean_load > 40 THEN 'HIGHER FREQUENCY NEEDED'
        ELSE 'OK' END AS demand_status
FROM cell
WHERE trips > 0
