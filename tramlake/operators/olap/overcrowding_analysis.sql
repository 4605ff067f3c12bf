WITH totals AS (
    SELECT grouping(route_name, month, hour_of_day, day_type, time_slot) AS grouping_id,
        route_name, month, hour_of_day, day_type, time_slot,
        round(favg(avg_occupancy_pct), 12) AS avg_occupancy, max(max_occupancy_pct) AS peak_occupancy,
        count(*) AS total_trips, count_if(avg_occupancy_pct > 85)::BIGINT AS overcrowded_trips,
        count_if(avg_occupancy_pct > 100)::BIGINT AS over_capacity_trips
    FROM ${fact_transport_corrected}
    GROUP BY ROLLUP (route_name, month, hour_of_day, day_type, time_slot)
)
SELECT *,
    CASE WHEN avg_occupancy > 90 THEN 'URGENT' WHEN avg_occupancy > 75 THEN 'RECOMMENDED'
        WHEN avg_occupancy > 60 THEN 'MONITOR' ELSE 'OK' END AS recommendation
FROM totals
WHERE total_trips > 0
