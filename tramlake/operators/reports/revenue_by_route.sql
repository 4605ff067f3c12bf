WITH sold AS (
    SELECT route_id, trip_id, ticket_id, price
    FROM ticket JOIN trip USING (trip_id)
    WHERE ticket.status NOT IN ('CANCELLED', 'REFUNDED')
), per_ticket AS (
    SELECT route_id, count(DISTINCT trip_id) AS trips, count(*) AS n, sum(price) AS total,
        avg(price) AS mean
    FROM sold
    GROUP BY route_id
), per_payment AS (
    SELECT route_id, count(*) AS n, sum(price) AS total, avg(price) AS mean,
        sum(amount) FILTER (payment_status = 'COMPLETED') AS collected
    FROM sold LEFT JOIN ${payments} USING (ticket_id)
    GROUP BY route_id
)
SELECT route_id, route_name, code_name AS agency_name, trips AS total_trips,
    per_payment.n AS tickets_sold, per_payment.total::DECIMAL(18, 2) AS gross_revenue,
    coalesce(collected, 0)::DECIMAL(18, 2) AS collected_revenue,
    per_payment.mean AS avg_ticket_price, per_ticket.n AS tickets_sold_corrected,
    per_ticket.total::DECIMAL(18, 2) AS gross_revenue_corrected,
    per_ticket.mean AS avg_ticket_price_corrected
FROM per_ticket
JOIN per_payment USING (route_id)
JOIN route USING (route_id)
JOIN code_list ON kind = 'agency' AND code_id = agency_id
