WITH refuel AS (SELECT *, coalesce(fuel_date >= DATE '2024-02-14', false) AS recent FROM ${fuel_logs})
SELECT vehicle_id, registration_number, vehicle_type, vehicle_status, count(recent) AS total_refuels,
    sum(fuel_amount)::DECIMAL(18, 2) AS total_fuel_l, avg(fuel_amount) AS avg_fuel_per_refuel_l,
    sum(fuel_cost)::DECIMAL(18, 2) AS total_fuel_cost, avg(fuel_cost) AS avg_fuel_cost,
    max(fuel_date) AS last_refuel_date,
    sum(if(recent, fuel_amount, 0))::DECIMAL(18, 2) AS fuel_l_last_30_days,
    sum(if(recent, fuel_cost, 0))::DECIMAL(18, 2) AS cost_last_30_days
FROM ${vehicle_info} LEFT JOIN refuel USING (vehicle_id)
GROUP BY ALL
