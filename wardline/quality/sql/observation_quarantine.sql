-- uses: typed_readings
SELECT source, id, charttime IS NULL AS bad_time, valuequantity IS NOT NULL AND valuenum IS NULL AS bad_value,
       item_code IS NULL AS bad_code,
       source <> 'outputevents' AND (patient_id IS NULL OR patient_id = '') AS bad_subject,
       (stay_id = '') IS TRUE OR (source = 'outputevents' AND stay_id IS NULL) AS bad_encounter
FROM typed_readings
WHERE bad_time OR bad_value OR bad_code OR bad_subject OR bad_encounter
