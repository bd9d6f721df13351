-- uses: flagged_diagnoses
SELECT patient_id, max(COLUMNS('history_.*')) FROM flagged_diagnoses GROUP BY patient_id
