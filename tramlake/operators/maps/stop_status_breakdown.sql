SELECT stop_id, demand_status AS status, count(*) AS count FROM ${stop_demand}
WHERE stop_id IS NOT NULL
GROUP BY ALL
