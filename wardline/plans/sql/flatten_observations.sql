-- uses: typed_readings
SELECT source, id, patient_id, stay_id, charttime, valuenum, unit, item_code, issued_at FROM typed_readings
