-- Really builds the combinations that the job only multiplies out.
WITH combined AS (
    SELECT trip_id, count(ticket_id) AS tickets, sum(price) AS fares, sum(delay_minutes) AS minutes
    FROM trip
    LEFT JOIN ${counted_tickets} USING (trip_id)
    LEFT JOIN delay_log USING (trip_id)
    LEFT JOIN capacity_log USING (trip_id)
    GROUP BY trip_id
)
SELECT fact.* REPLACE (
    tickets AS passengers,
    fares::DECIMAL(28, 2) AS revenue,
    coalesce(minutes, 0)::BIGINT AS total_delay_min)
FROM ${fact_transport_corrected} AS fact JOIN combined USING (trip_id)
