SELECT * FROM ticket WHERE status NOT IN ('CANCELLED', 'REFUNDED')
