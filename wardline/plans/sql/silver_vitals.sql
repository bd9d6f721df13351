-- uses: vital_readings, fitting_stays
SELECT stay_id, charttime, valuenum, vital_type
FROM vital_readings LEFT JOIN fitting_stays USING (row_no) WHERE stay_id <> ''
UNION ALL
SELECT fitting_stay, charttime, valuenum, vital_type
FROM vital_readings JOIN fitting_stays USING (row_no) WHERE stay_id IS NULL
