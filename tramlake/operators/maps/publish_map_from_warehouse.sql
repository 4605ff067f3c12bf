SELECT 'export_stop_layer' AS dataset, stop_id AS item_id, status AS label, count(*) AS amount
FROM ${export_stop_layer}
GROUP BY ALL
UNION ALL
SELECT 'export_stop_demand_documents', stop_id, bar.status, bar.count::BIGINT
FROM (
    SELECT stop_id,
        unnest(if(len(status_breakdown) = 0, [{status: 'NONE', count: 0}], status_breakdown)) AS bar
    FROM ${export_stop_demand_documents}
)
UNION ALL
SELECT 'export_route_layer', shape_id, recommendation, trip_count
FROM ${export_route_layer}
