SELECT * FROM ${shape_polylines} ORDER BY md5('42' || shape_id), shape_id LIMIT 300
