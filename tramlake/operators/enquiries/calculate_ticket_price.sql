SELECT request_id, fare_rule_id, discount_id, price, corrected_price
FROM ${request_fares}
WHERE request_type = 'quote_price'
