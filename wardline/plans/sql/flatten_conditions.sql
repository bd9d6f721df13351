SELECT id, @id(subject) AS patient_id, @entry(code, system) AS icd_system, @codes(code)[1] AS icd_code,
       @time(recordeddate) AS recorded_at
FROM conditions
