WITH fact AS ${fact_transport_corrected}
SELECT * FROM ${mismatch_of_fact}
