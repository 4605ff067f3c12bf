-- Reads a relation named fact.
SELECT grouping(route_name, month, year, hour_of_day, day_type, time_slot, trip_status) AS grouping_id,
    route_name, month, year, hour_of_day, day_type, time_slot, trip_status,
    count(*) AS total_trips, sum(fact.passengers)::BIGINT AS total_passengers,
    sum(fact.revenue)::DECIMAL(28, 2) AS total_revenue,
    round(favg(fact.avg_delay_min), 12) AS avg_delay_min, max(fact.total_delay_min) AS max_delay_min,
    round(favg(fact.avg_occupancy_pct), 12) AS avg_occupancy_pct,
    max(fact.max_occupancy_pct) AS max_occupancy_pct,
    count_if(fact.avg_occupancy_pct > 85)::BIGINT AS overcrowded_trips,
    count_if(fact.avg_delay_min > 10)::BIGINT AS delayed_trips
FROM fact
GROUP BY CUBE (route_name, month, year, hour_of_day, day_type, time_slot, trip_status)
HAVING count(*) > 0
