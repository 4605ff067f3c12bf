SELECT shape_id, route_id, route_name, trip_count FROM ${export_route_layer}
