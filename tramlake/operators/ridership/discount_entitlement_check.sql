WITH sale AS (
    SELECT *, NOT EXISTS (
        FROM ${discounts} AS held
        WHERE person_role = 'PASSENGER' AND person_id = passenger_id
            AND held.discount_id = sold.discount_id AND held.status IN ('ACTIVE', 'EXPIRED')
            AND coalesce(assigned_date <= purchase_date, true)
            AND coalesce(purchase_date <= expiry_date, true)) AS uncovered
    FROM ${counted_tickets} AS sold
    WHERE discount_id IS NOT NULL AND purchase_date IS NOT NULL
)
SELECT discount_id, date_trunc('month', purchase_date)::DATE AS month_start,
    code_name AS discount_name, count(*) AS tickets, count(*) FILTER (uncovered) AS uncovered_tickets,
    count(DISTINCT passenger_id) FILTER (uncovered) AS uncovered_passengers,
    coalesce(sum(sale.price) FILTER (uncovered), 0)::DECIMAL(18, 2) AS uncovered_revenue
FROM sale LEFT JOIN code_list ON kind = 'discount' AND code_id = discount_id
GROUP BY ALL
