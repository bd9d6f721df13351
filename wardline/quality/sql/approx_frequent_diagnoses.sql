-- uses: flatten_conditions
SELECT *, EXISTS (
    FROM diagnosis_rules WHERE ends_with(icd_system, system_suffix) AND starts_with(icd_code, code_prefix)) AS covered
FROM (
    SELECT icd_system, icd_code, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM flatten_conditions
    WHERE icd_system IS NOT NULL AND icd_code IS NOT NULL
    GROUP BY icd_system, icd_code
)
WHERE estimated_rows >= 0.005 * total_rows
