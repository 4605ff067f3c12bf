WITH made AS (SELECT trip_id, count(*) AS made FROM ${complaints} GROUP BY trip_id),
to_come AS (
    SELECT trip_id FROM trip
    WHERE trip_date > DATE '2024-03-15' OR trip_date = DATE '2024-03-15' AND start_time > 43200
)
SELECT route_id, route_name,
    CASE
        WHEN trip_status = 'CANCELLED' THEN 'CANCELLED'
        WHEN avg_delay_min > 10 THEN if(avg_occupancy_pct > 85, 'LATE_AND_CROWDED', 'LATE')
        ELSE if(avg_occupancy_pct > 85, 'CROWDED', 'NORMAL')
    END AS service,
    count(*) AS trips, sum(passengers)::BIGINT AS riders,
    coalesce(sum(made), 0)::BIGINT AS complaints,
    1000 * coalesce(sum(made), 0) / nullif(sum(passengers), 0) AS per_1000_riders
FROM ${fact_transport_corrected} ANTI JOIN to_come USING (trip_id) LEFT JOIN made USING (trip_id)
GROUP BY ALL
