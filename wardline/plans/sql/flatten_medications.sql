SELECT id, @id(subject) AS patient_id, @id(context) AS stay_id, @codes(medicationcodeableconcept)[1] AS drug_code,
       @time(opens) AS start_time, @time(closes) AS end_time, @value(dosage) AS dose, @entry(dosage, unit) AS dose_unit
FROM (
    SELECT *,
           if(effectiveperiod IS NULL, effectivedatetime, @entry(effectiveperiod, start)) AS opens,
           if(effectiveperiod IS NULL, effectivedatetime, @entry(effectiveperiod, end)) AS closes
    FROM medications
)
