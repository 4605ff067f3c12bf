WITH load AS (SELECT trip_id, avg(passenger_count) AS aboard FROM capacity_log GROUP BY trip_id),
hour AS (
    SELECT route_id, if(isodow(trip_date) > 5, 'WEEKEND', 'WORKDAY') AS day_type,
        floor(start_time / 3600)::INT AS hour_of_day, count(DISTINCT trip_date) AS service_days,
        count(*) / count(DISTINCT trip_date) AS trips_per_day,
        count(aboard) FILTER (capacity > 0) AS counted_trips,
        round(favg(100 * aboard / capacity) FILTER (capacity > 0), 11) AS avg_occupancy
    FROM trip LEFT JOIN vehicle USING (vehicle_id) LEFT JOIN load USING (trip_id)
    WHERE trip.status IS DISTINCT FROM 'CANCELLED'
        AND trip_date IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
SELECT route_id, route_name, hour.* EXCLUDE (route_id),
    ceil(round(trips_per_day * avg_occupancy / 75, 9))::BIGINT AS needed_trips_per_day
FROM hour JOIN route USING (route_id)
WHERE avg_occupancy > 75
