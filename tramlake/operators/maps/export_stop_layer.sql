WITH marker AS (
    SELECT DISTINCT stops.stop_id, vehicle_type_id, coalesce(demand_status, 'OK') AS status,
        stops.stop_name, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM stops LEFT JOIN ${stop_demand} AS cell
        ON cell.stop_id = stops.stop_id AND month + hour_of_day + length(day_type) IS NOT NULL
)
SELECT *, ceil(row_number() OVER (ORDER BY stop_id, vehicle_type_id, status) / 2000)::INT AS page
FROM marker
