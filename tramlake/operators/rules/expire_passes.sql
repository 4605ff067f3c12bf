SELECT person_id AS passenger_id, pass_id, end_date, status AS old_status,
    if(status = 'ACTIVE' AND end_date < DATE '2024-03-15', 'EXPIRED', status) AS status
FROM ${passes}
