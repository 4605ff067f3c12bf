SELECT stop_id, unnest(hourly, recursive := true) FROM ${export_stop_demand_documents}
