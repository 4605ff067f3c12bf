WITH service AS (
    SELECT shape_id, count(*) AS trips, min(route.route_id) AS route_id,
        favg(avg_occupancy_pct)::DECIMAL(38, 9) AS occupancy, favg(avg_delay_min)::DECIMAL(38, 9) AS delay
    FROM trip
    LEFT JOIN route ON route.route_id = trip.route_id
    LEFT JOIN ${fact_transport_corrected} USING (trip_id)
    GROUP BY shape_id
)
SELECT shape_id, route_id, coalesce(route_name, 'Route ' || shape_id) AS route_name,
    coalesce(trips, 0) AS trip_count, points,
    if(occupancy > 90,
        if(delay > 10, 'FULL_REVISION', 'INCREASE_FREQUENCY'),
        if(delay > 10, 'ADJUST_SCHEDULE', 'NO_URGENT_ACTION')) AS recommendation,
    round(coalesce(occupancy, 0), 1)::DOUBLE AS avg_occupancy,
    round(coalesce(delay, 0), 1)::DOUBLE AS avg_delay
FROM ${shape_polylines} LEFT JOIN service USING (shape_id) LEFT JOIN route USING (route_id)
