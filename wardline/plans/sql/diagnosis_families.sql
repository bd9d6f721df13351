-- uses: flatten_conditions
SELECT patient_id, family, count(DISTINCT row_no) AS condition_rows, min(recorded_at) AS first_recorded
FROM (SELECT *, row_number() OVER () AS row_no FROM flatten_conditions)
JOIN diagnosis_rules ON ends_with(icd_system, system_suffix) AND starts_with(icd_code, code_prefix)
WHERE patient_id <> ''
GROUP BY ALL
