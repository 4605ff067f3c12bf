SELECT 'trip_delays' AS snapshot, count(*) AS row_count,
    coalesce(sum(total_delay_records), 0)::BIGINT AS control_total
FROM ${trip_delays}
UNION ALL SELECT 'revenue_by_route', count(*), coalesce(sum(tickets_sold), 0)::BIGINT
FROM ${revenue_by_route}
UNION ALL SELECT 'passenger_complaints', count(*), coalesce(sum(total_complaints), 0)::BIGINT
FROM ${passenger_complaints}
UNION ALL SELECT 'vehicle_occupancy_stats', count(*), coalesce(sum(records), 0)::BIGINT
FROM ${vehicle_occupancy_stats}
UNION ALL SELECT 'fuel_consumption', count(*), coalesce(sum(total_refuels), 0)::BIGINT
FROM ${fuel_consumption}
