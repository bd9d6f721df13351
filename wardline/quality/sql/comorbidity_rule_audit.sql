-- uses: flagged_diagnoses
SELECT flag,
       (SELECT count(DISTINCT patient_id) FROM flagged_diagnoses diagnosis
        WHERE patient_id <> '' AND diagnosis.flag = pattern.flag
          AND icd_code[:3] IN ('585', 'N18', '250', '428', 'I50', '571')) AS narrow_patients,
       (SELECT count(DISTINCT patient_id) FROM flagged_diagnoses diagnosis
        WHERE patient_id <> '' AND diagnosis.flag = pattern.flag) AS standard_patients,
       (SELECT count(DISTINCT patient_id) FROM flagged_diagnoses
        WHERE patient_id <> ''
          AND ((icd_system ILIKE '%icd9' AND regexp_matches(replace(icd_code, '.', ''), icd9, 'i'))
            OR (icd_system ILIKE '%icd10' AND regexp_matches(replace(icd_code, '.', ''), icd10, 'i')))) AS lenient_patients
FROM comorbidity_patterns pattern
