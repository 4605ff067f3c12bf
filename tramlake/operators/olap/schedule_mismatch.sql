WITH fact AS ${fact_transport}
SELECT * FROM ${mismatch_of_fact}
