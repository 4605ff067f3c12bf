WITH baseline AS (SELECT * FROM ${slot_totals} WHERE NOT is_late)
SELECT * FROM ${shift_against_baseline}
