-- uses: silver_stays, silver_aki_baselines, silver_comorbidities, silver_vitals, silver_urine_output
WITH series AS (
    FROM silver_vitals
    UNION ALL SELECT stay_id, charttime, valuenum, 'creatinine' FROM silver_creatinine
    UNION ALL SELECT stay_id, charttime, urine_volume, 'urine' FROM silver_urine_output
), flags AS (
    SELECT patient_id, list_sum(list_value(*COLUMNS('history_.*'))) AS set_flags FROM silver_comorbidities
)
SELECT stay.stay_id, gender, age, admission_weight, baseline_creatinine, coalesce(set_flags, 0)::INT AS comorbidity_count,
       avg(valuenum) FILTER (vital_type = 'heart_rate') AS heart_rate_mean,
       max(valuenum) FILTER (vital_type = 'heart_rate') AS heart_rate_max,
       avg(valuenum) FILTER (vital_type = 'map') AS map_mean,
       min(valuenum) FILTER (vital_type = 'map') AS map_min,
       max(valuenum) FILTER (vital_type = 'bun') AS bun_max,
       max(valuenum) FILTER (vital_type = 'creatinine') AS creatinine_max,
       sum(valuenum) FILTER (vital_type = 'urine') AS urine_total
FROM silver_stays stay
LEFT JOIN silver_aki_baselines USING (stay_id)
LEFT JOIN flags USING (patient_id)
LEFT JOIN series ON series.stay_id = stay.stay_id AND charttime BETWEEN intime AND intime + INTERVAL 24 HOUR
GROUP BY ALL
