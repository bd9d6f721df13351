-- uses: flatten_encounters, typed_readings
SELECT row_no, stay.stay_id AS fitting_stay, intime
FROM typed_readings JOIN flatten_encounters stay USING (patient_id)
WHERE charttime BETWEEN intime - INTERVAL 7 DAY AND outtime
