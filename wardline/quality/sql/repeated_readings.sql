-- uses: typed_readings
SELECT source, patient_id, stay_id, item_code, charttime, count(*) AS row_count, count(DISTINCT id) AS id_count,
       count(DISTINCT valuenum) AS value_count, min(valuenum) AS min_value, max(valuenum) AS max_value
FROM typed_readings
WHERE item_code IS NOT NULL AND charttime IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
