-- uses: typed_readings
SELECT source, item_code, unit, list(valuenum ORDER BY valuenum) AS in_order
FROM typed_readings
WHERE item_code IS NOT NULL AND valuenum IS NOT NULL
GROUP BY ALL
