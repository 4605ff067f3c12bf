WITH leg AS (
    SELECT vehicle_id, fuel_amount, mileage - lag(mileage) OVER (PARTITION BY vehicle_id
        ORDER BY fuel_date, mileage, fuel_log_id NULLS LAST, fuel_amount NULLS LAST) AS km
    FROM ${fuel_logs}
    WHERE fuel_date IS NOT NULL AND mileage IS NOT NULL
), total AS (
    SELECT vehicle_id, vehicle_type_id, count(*) AS intervals, sum(km)::DECIMAL(18, 2) AS distance_km,
        sum(fuel_amount)::DECIMAL(18, 2) AS fuel_l
    FROM leg JOIN vehicle USING (vehicle_id)
    WHERE fuel_amount > 0 AND km > 0 AND km <= 5000
    GROUP BY ALL
)
SELECT *, 100 * fuel_l / distance_km AS l_per_100km,
    100 * sum(fuel_l) OVER fleet / sum(distance_km) OVER fleet AS type_l_per_100km
FROM total
WINDOW fleet AS (PARTITION BY vehicle_type_id)
