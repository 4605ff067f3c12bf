SELECT ticket_id, purchase_date, status AS old_status,
    if(status = 'VALID' AND purchase_date < DATE '2024-03-14', 'EXPIRED', status) AS status
FROM ticket
