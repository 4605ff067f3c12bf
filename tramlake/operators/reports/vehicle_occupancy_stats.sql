SELECT vehicle_id, registration_number, avg(passenger_count) AS avg_passengers,
    max(passenger_count) AS max_passengers, count(*) AS records
FROM capacity_log JOIN vehicle USING (vehicle_id)
GROUP BY ALL
