-- uses: kdigo_stages
SELECT worst_stage, count(*) AS stays, median(epoch(outtime - intime) / 3600) AS median_stay_hours,
       count(*) FILTER (death_time BETWEEN intime AND intime + INTERVAL 30 DAY) AS deaths_30d,
       count(*) FILTER (EXISTS (
           FROM silver_stays later
           WHERE later.patient_id = stay.patient_id AND later.patient_id <> ''
             AND later.intime > stay.outtime AND later.intime <= stay.outtime + INTERVAL 30 DAY)) AS readmissions_30d
FROM (SELECT stay_id, max(stage) AS worst_stage FROM kdigo_stages GROUP BY stay_id)
JOIN silver_stays stay USING (stay_id) LEFT JOIN flatten_patients USING (patient_id)
GROUP BY worst_stage
