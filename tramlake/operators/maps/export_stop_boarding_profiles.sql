WITH measured AS (
    SELECT *, total_boardings AS measure FROM ${stop_demand_corrected} WHERE grouping_id = 0
)
SELECT * FROM ${charts_of_cells}
