-- uses: flatten_encounters, flagged_diagnoses
SELECT stay_id, count(diagnosis.id) AS known_conditions, coalesce(max(COLUMNS('history_.*')), 0) AS "\0"
FROM flatten_encounters stay LEFT JOIN flagged_diagnoses diagnosis
  ON diagnosis.patient_id = stay.patient_id AND stay.patient_id <> '' AND recorded_at <= intime
GROUP BY stay_id
