-- uses: silver_stays, aki_onset
WITH cohort AS (
    SELECT patient_id FROM silver_stays JOIN aki_onset USING (stay_id) WHERE onset_time IS NOT NULL AND patient_id != ''
), records AS (
    SELECT 'patients' AS table_name, id AS patient, NULL AS stay, list_value(*COLUMNS(*)) AS cells FROM patients
    UNION ALL SELECT 'encounters', @id(subject), id, list_value(*COLUMNS(*)) FROM encounters
    UNION ALL SELECT 'conditions', @id(subject), NULL, list_value(*COLUMNS(*)) FROM conditions
    UNION ALL SELECT 'chartevents', @id(subject), @id(encounter), list_value(*COLUMNS(*)) FROM chartevents
    UNION ALL SELECT 'labevents', @id(subject), @id(encounter), list_value(*COLUMNS(*)) FROM labevents
    UNION ALL SELECT 'outputevents', NULL, @id(encounter), list_value(*COLUMNS(*)) FROM outputevents
    UNION ALL SELECT 'medications', @id(subject), @id(context), list_value(*COLUMNS(*)) FROM medications
), judged AS (
    SELECT table_name, [length(cell) FOR cell IN cells IF cell != ''] AS lengths,
           patient IN (FROM cohort)
               OR stay IN (SELECT stay_id FROM silver_stays SEMI JOIN cohort USING (patient_id) WHERE stay_id != '')
               AS taken
    FROM records
)
SELECT table_name, count(*) AS source_rows, count(*) FILTER (taken) AS row_count,
       coalesce(sum(len(lengths)) FILTER (taken), 0)::BIGINT AS filled_cells,
       coalesce(sum(list_sum(lengths)) FILTER (taken), 0)::BIGINT AS total_chars
FROM judged GROUP BY table_name
