-- uses: labelled_stays, diagnosis_families
WITH RECURSIVE subsets(patient_id, families) AS (
    SELECT patient_id, [family] FROM diagnosis_families
    UNION ALL
    SELECT patient_id, list_append(families, family) FROM subsets JOIN diagnosis_families USING (patient_id)
    WHERE family > families[-1]
    QUALIFY count(*) OVER (PARTITION BY families, family) >= 3
)
SELECT families, len(families)::INT AS set_size, count(*) AS patients,
       count(*) / (SELECT count(DISTINCT patient_id) FROM diagnosis_families) AS support,
       count(*) FILTER (patient_id IN (SELECT patient_id FROM labelled_stays WHERE onset_time IS NOT NULL)) AS aki_patients
FROM subsets
GROUP BY families
HAVING count(*) >= 3 AND 50 * count(*) >= (SELECT count(DISTINCT patient_id) FROM diagnosis_families)
