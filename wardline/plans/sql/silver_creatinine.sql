-- uses: fitting_stays
SELECT fitting_stay AS stay_id, patient_id, charttime, valuenum
FROM typed_readings JOIN fitting_stays USING (row_no)
WHERE source = 'labevents' AND contains(code, '50912') AND valuenum IS NOT NULL
