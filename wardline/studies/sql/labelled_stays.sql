-- uses: aki_onset, silver_comorbidities
SELECT stay.*, onset_time, hours_to_onset, coalesce(COLUMNS('history_.*'), 0) AS "\0"
FROM silver_stays stay JOIN aki_onset USING (stay_id) LEFT JOIN silver_comorbidities USING (patient_id)
WHERE label_rows > 0
