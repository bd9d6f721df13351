-- uses: vital_readings, fitting_stays
SELECT source, id, stay_id, charttime, valuenum, vital_type, 'encounter' AS resolved_by
FROM vital_readings WHERE stay_id <> ''
UNION ALL
SELECT source, id, fitting_stay, charttime, valuenum, vital_type, 'time'
FROM vital_readings JOIN fitting_stays USING (row_no) WHERE stay_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY if(intime <= charttime, intime, NULL) DESC NULLS LAST, intime, fitting_stay) = 1
