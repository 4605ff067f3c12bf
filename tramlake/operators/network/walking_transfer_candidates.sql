-- Applies the haversine formula to all stops within a hundredth of a degree of latitude.
SELECT a.stop_id AS from_stop_id, a.vehicle_type_id AS from_stop_vt, b.stop_id AS to_stop_id,
    b.vehicle_type_id AS to_stop_vt,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m,
    coalesce(list_contains(a.transfers, {'to_stop_id': b.stop_id, 'to_stop_vt': b.vehicle_type_id}),
        false) AS listed
FROM stops AS a JOIN stops AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE (a.stop_id != b.stop_id OR a.vehicle_type_id != b.vehicle_type_id) AND distance_m <= 400
