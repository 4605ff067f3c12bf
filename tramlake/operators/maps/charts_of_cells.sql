-- Reads a relation named measured: rows of the demand cube, each with the measure to chart.
WITH stop AS (SELECT DISTINCT stop_id FROM stops),
by_hour AS (
    SELECT stop_id, hour_of_day::INT AS hour,
        coalesce(sum(measure) FILTER (day_type = 'WORKDAY'), 0)::BIGINT AS weekday,
        coalesce(sum(measure) FILTER (day_type = 'WEEKEND'), 0)::BIGINT AS weekend
    FROM (SELECT stop_id, unnest(range(24)) AS hour_of_day FROM stop)
    LEFT JOIN measured USING (stop_id, hour_of_day)
    GROUP BY ALL
), by_month AS (
    SELECT stop_id, month, sum(measure)::BIGINT AS count FROM measured
    WHERE month IS NOT NULL GROUP BY ALL
), by_status AS (SELECT stop_id, demand_status AS status, count(*) AS count FROM measured GROUP BY ALL)
SELECT stop_id, coalesce(usual, 'OK') AS status, hourly, coalesce(months, []) AS monthly,
    coalesce(statuses, []) AS status_breakdown
FROM (
    SELECT stop_id, list(struct_pack(hour, weekday, weekend) ORDER BY hour) AS hourly
    FROM by_hour GROUP BY ALL)
LEFT JOIN (
    SELECT stop_id, list(struct_pack(month, count) ORDER BY month) AS months
    FROM by_month GROUP BY ALL) USING (stop_id)
LEFT JOIN (
    SELECT stop_id, list(struct_pack(status, count) ORDER BY status) AS statuses,
        first(status ORDER BY count DESC, status) AS usual
    FROM by_status GROUP BY ALL) USING (stop_id)
