"""Management reports on delays, revenue, complaints, occupancy and fuel."""
