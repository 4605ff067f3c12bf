-- Reads a relation named fact.
WITH totals AS (
    SELECT grouping(route_name, hour_of_day, day_type) AS grouping_id, route_name, hour_of_day,
        day_type, count(*) AS total_trips, round(favg(avg_delay_min), 12) AS avg_delay,
        max(total_delay_min) AS max_delay, count_if(avg_delay_min > 10)::BIGINT AS chronic_delay_trips
    FROM fact
    GROUP BY ROLLUP (route_name, hour_of_day, day_type)
)
SELECT *,
    ((chronic_delay_trips * 100000 // total_trips + 5) // 10 * 0.01)::DECIMAL(5, 2) AS chronic_delay_pct,
    CASE WHEN avg_delay > 15 THEN 'CRITICAL' WHEN avg_delay > 10 THEN 'PROBLEMATIC'
        WHEN avg_delay > 5 THEN 'MODERATE' ELSE 'OK' END AS schedule_status
FROM totals
WHERE total_trips > 0
