SELECT shape_id, count(*) AS point_count,
    list([shape_pt_lat::DOUBLE, shape_pt_lon::DOUBLE]
        ORDER BY shape_pt_sequence, shape_pt_lat, shape_pt_lon) AS points
FROM ${shape_points}
WHERE COLUMNS('^shape_') IS NOT NULL
GROUP BY shape_id
