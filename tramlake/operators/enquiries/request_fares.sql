-- The fare of every request, worked out in whole cents and hundredths of a percent.
WITH terms AS (
    SELECT DISTINCT request_id, request_type, fare_rule_id, discount_id,
        (SELECT (price * 100)::BIGINT FROM code_list
            WHERE kind = 'fare_rule' AND code_id = fare_rule_id) AS cents,
        (SELECT (percentage * 100)::BIGINT FROM code_list
            WHERE kind = 'discount' AND code_id = discount_id
                AND coalesce(valid_to >= DATE '2024-03-15', true)) AS cut
    FROM request_log
), exact AS (SELECT *, cents * (10000 - coalesce(cut, 0)) AS millionths FROM terms)
SELECT request_id, request_type, fare_rule_id, discount_id,
    (sign(millionths) * ((abs(millionths) + 5000) // 10000) * 0.01)::DECIMAL(10, 2) AS corrected_price,
    if(discount_id IS NULL OR cut IS NOT NULL, corrected_price, NULL) AS price
FROM exact
