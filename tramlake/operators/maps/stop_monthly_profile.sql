SELECT stop_id, month, count(*) AS count FROM ${stop_demand}
WHERE stop_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
