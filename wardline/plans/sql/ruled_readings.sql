-- uses: typed_readings
SELECT reading.*, rule_id, measure, rule.unit AS expected_unit, min_value, max_value
FROM typed_readings reading JOIN item_rules rule ON list_contains(codes, rule.item_code)
QUALIFY rule_id = min(rule_id) OVER (PARTITION BY row_no)
