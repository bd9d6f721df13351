-- uses: flatten_encounters, flatten_patients, typed_readings
SELECT stay_id, patient_id, gender, year(intime) - year(birth_date) AS age, intime, outtime,
       (SELECT avg(valuenum) FROM typed_readings reading
        WHERE source = 'chartevents' AND contains(code, '226512') AND reading.stay_id = stay.stay_id) AS admission_weight
FROM flatten_encounters stay LEFT JOIN flatten_patients USING (patient_id)
