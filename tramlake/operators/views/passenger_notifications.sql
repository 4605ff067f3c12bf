SELECT passenger_id, passenger_name, notification_type, message, status, sent_time
FROM ${notifications} JOIN ${passenger_names} ON passenger_id = person_id
