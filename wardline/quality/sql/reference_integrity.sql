-- uses: flatten_encounters, flatten_conditions, flatten_medications, typed_readings
WITH to_patients(table_name, named) AS (
    SELECT 'encounters', patient_id FROM flatten_encounters
    UNION ALL SELECT 'conditions', patient_id FROM flatten_conditions
    UNION ALL SELECT 'medications', patient_id FROM flatten_medications
    UNION ALL SELECT source, patient_id FROM typed_readings WHERE source <> 'outputevents'
), to_stays(table_name, column_name, named, own_patient) AS (
    SELECT source, 'encounter', stay_id, patient_id FROM typed_readings
    UNION ALL SELECT 'medications', 'context', stay_id, patient_id FROM flatten_medications
), judged AS (
    SELECT table_name, 'subject' AS column_name, named, named IN (SELECT id FROM patients) AS known, false AS differs
    FROM to_patients
    UNION ALL
    SELECT table_name, column_name, named, stay_id IS NOT NULL,
           own_patient <> '' AND patient_id <> '' AND own_patient <> patient_id
    FROM to_stays LEFT JOIN flatten_encounters ON named = stay_id
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (named IS NULL OR named = '') AS missing_rows,
       count(*) FILTER (named <> '' AND NOT known) AS orphan_rows,
       count(DISTINCT named) FILTER (named <> '' AND NOT known) AS orphan_ids,
       if(column_name = 'subject' OR table_name = 'outputevents', NULL, count(*) FILTER (differs)) AS other_patient_rows
FROM judged
GROUP BY table_name, column_name
