WITH item AS (
    SELECT trip_id, purchase_date AS day, ticket_id, price FROM ${counted_tickets}
    UNION ALL BY NAME SELECT trip_id, reported_time::DATE AS day, delay_id, delay_minutes FROM delay_log
    UNION ALL BY NAME
    SELECT trip_id, recorded_time::DATE AS day, capacity_log_id, passenger_count FROM capacity_log
), batched AS (
    SELECT *, CASE WHEN day < DATE '2024-03-13' THEN 0 WHEN day = DATE '2024-03-13' THEN 1
        WHEN day = DATE '2024-03-14' THEN 2 ELSE 3 END AS batch
    FROM item
)
SELECT trip_id, trip_date, count(ticket_id) AS passengers, sum(price)::DECIMAL(18, 2) AS revenue,
    count(delay_id) AS delay_records, count(capacity_log_id) AS load_records,
    coalesce(sum(delay_minutes), 0)::BIGINT AS total_delay_min,
    coalesce(avg(delay_minutes), 0) AS avg_delay_min, max(passenger_count) AS max_passengers,
    coalesce(max(batch), 0) AS last_batch
FROM trip LEFT JOIN batched USING (trip_id)
GROUP BY ALL
