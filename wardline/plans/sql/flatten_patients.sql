SELECT id AS patient_id, gender, @time(birthdate) AS birth_date, @time(deceaseddatetime) AS death_time
FROM patients
