SELECT pass_id, passenger_id, passenger_name, pass_type,
    (SELECT code_name FROM code_list WHERE kind = 'zone' AND code_id = zone_id) AS zone_name,
    start_date, end_date, date_diff('day', DATE '2024-03-15', end_date)::INT AS days_remaining,
    status, price
FROM ${passes} JOIN ${passenger_names} ON passenger_id = person_id
WHERE status = 'ACTIVE' AND days_remaining >= 0
