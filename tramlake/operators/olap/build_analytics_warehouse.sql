SELECT 'dim_time' AS snapshot, count(*) AS row_count, sum(hour(tick))::BIGINT AS control_total
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 HOUR) AS ticks(tick)
UNION ALL SELECT 'fact_transport', count(*), coalesce(sum(passengers), 0)::BIGINT
FROM ${fact_transport}
UNION ALL SELECT 'transport_cube', count(*), coalesce(sum(total_trips), 0)::BIGINT
FROM ${transport_cube}
UNION ALL SELECT 'schedule_mismatch', count(*), coalesce(sum(chronic_delay_trips), 0)::BIGINT
FROM ${schedule_mismatch}
UNION ALL SELECT 'overcrowding_analysis', count(*), coalesce(sum(overcrowded_trips), 0)::BIGINT
FROM ${overcrowding_analysis}
UNION ALL SELECT 'stop_demand', count(*), coalesce(sum(total_trips_through), 0)::BIGINT
FROM ${stop_demand}
UNION ALL SELECT 'ride_shift_detection', count(*), coalesce(sum(actual_passengers), 0)::BIGINT
FROM ${ride_shift_detection}
UNION ALL SELECT 'optimization_recommendations', count(*), coalesce(sum(hour_of_day), 0)::BIGINT
FROM ${optimization_recommendations}
