-- uses: flatten_conditions, comorbidity_patterns
SELECT *,
       (flag = 'history_ckd')::INT AS history_ckd,
       (flag = 'history_diabetes')::INT AS history_diabetes,
       (flag = 'history_chf')::INT AS history_chf,
       (flag = 'history_hypertension')::INT AS history_hypertension,
       (flag = 'history_sepsis')::INT AS history_sepsis,
       (flag = 'history_liver_disease')::INT AS history_liver_disease
FROM (
    SELECT *, coalesce((
        SELECT flag FROM comorbidity_patterns
        WHERE (ends_with(icd_system, 'icd9') AND regexp_matches(icd_code, icd9))
           OR (ends_with(icd_system, 'icd10') AND regexp_matches(icd_code, icd10))), '') AS flag
    FROM flatten_conditions
)
