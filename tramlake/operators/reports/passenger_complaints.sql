WITH made AS ${complaints}
SELECT passenger_id, passenger_name,
    (SELECT count(*) FROM made WHERE person_id = passenger_id) AS total_complaints,
    (SELECT max(complaint_date) FROM made WHERE person_id = passenger_id) AS last_complaint_date
FROM ${passenger_names}
