WITH measured AS (SELECT *, 1 AS measure FROM ${stop_demand})
SELECT * EXCLUDE (status) FROM ${charts_of_cells}
