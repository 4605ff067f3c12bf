WITH alone AS (
    SELECT *, CASE
        WHEN NOT has_passenger THEN 'UNKNOWN_PASSENGER'
        WHEN NOT has_discount THEN 'UNKNOWN_DISCOUNT'
        WHEN NOT has_officer THEN 'UNKNOWN_OFFICER'
        WHEN EXISTS (FROM ${discounts} AS held WHERE status = 'ACTIVE'
            AND person_id = passenger_id AND held.discount_id = request.discount_id)
            THEN 'ALREADY_ACTIVE'
    END AS fault, coalesce(expiry_date < DATE '2024-03-15', false) AS lapsed
    FROM ${known_references} AS request
    WHERE request_type = 'assign_discount'
), judged AS (
    SELECT request_id, passenger_id, discount_id, officer_id, expiry_date, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (FROM alone AS other WHERE other.fault IS NULL AND NOT other.lapsed
            AND other.passenger_id = alone.passenger_id AND other.discount_id = alone.discount_id
            AND other.request_id < alone.request_id) THEN 'ALREADY_ACTIVE'
        WHEN lapsed THEN 'BAD_EXPIRY'
        ELSE 'ACCEPTED'
    END AS outcome
    FROM alone
), added AS (
    SELECT request_id,
        (SELECT coalesce(max(passenger_discount_id), 0) FROM ${discounts})
            + row_number() OVER (ORDER BY request_id) AS passenger_discount_id,
        DATE '2024-03-15' AS assigned_date, 'ACTIVE' AS status
    FROM judged WHERE outcome = 'ACCEPTED'
)
SELECT * FROM judged LEFT JOIN added USING (request_id)
