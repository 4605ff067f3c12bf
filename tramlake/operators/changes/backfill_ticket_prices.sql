WITH fares AS (
    SELECT ticket_id, status, purchase_date,
        round(rule.price::DECIMAL(18, 2) * (100 - coalesce(discount.percentage, 0)) * 0.01, 2) AS fare
    FROM ticket
    LEFT JOIN code_list AS rule ON rule.kind = 'fare_rule' AND rule.code_id = fare_rule_id
    LEFT JOIN code_list AS discount ON discount.kind = 'discount' AND discount.code_id = discount_id
        AND (discount.valid_to < coalesce(purchase_date, DATE '2024-03-15')) IS NOT TRUE
    WHERE ticket.price IS NULL
), judged AS (
    SELECT *, CASE
        WHEN fare IS NULL THEN 'NO_FARE'
        WHEN fare NOT BETWEEN 0 AND 999999.99
            OR status NOT IN ('VALID', 'USED', 'EXPIRED', 'CANCELLED', 'REFUNDED') THEN 'BAD_VALUE'
        ELSE 'UPDATED'
    END AS outcome
    FROM fares
)
SELECT ticket_id, outcome, (CASE WHEN outcome = 'UPDATED' THEN fare END)::DECIMAL(8, 2) AS price,
    if(outcome = 'UPDATED' AND status = 'VALID' AND purchase_date < DATE '2024-03-14', 'EXPIRED', status)
        AS status
FROM judged
