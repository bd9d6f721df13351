-- uses: silver_stays, silver_aki_baselines, comorbidities_at_admission
SELECT stay_id, baseline_creatinine,
       142 * pow(0.9938, if(age BETWEEN 18 AND 120, age, NULL)) * CASE gender
           WHEN 'F' THEN least(scr / 0.7, 1) ** (-0.241) * greatest(scr / 0.7, 1) ** (-1.2) * 1.012
           WHEN 'M' THEN least(scr / 0.9, 1) ** (-0.302) * greatest(scr / 0.9, 1) ** (-1.2)
       END * if(scr IS NULL, NULL, 1) AS filtration_rate,
       CASE WHEN filtration_rate < 15 THEN 'G5' WHEN filtration_rate < 30 THEN 'G4'
            WHEN filtration_rate < 45 THEN 'G3b' WHEN filtration_rate < 60 THEN 'G3a'
            WHEN filtration_rate < 90 THEN 'G2' WHEN filtration_rate >= 90 THEN 'G1' END AS category,
       history_ckd, (filtration_rate < 60 AND history_ckd = 0) IS TRUE AS uncoded_impairment
FROM (SELECT *, if(baseline_creatinine BETWEEN 0.1 AND 25, baseline_creatinine, NULL) AS scr FROM silver_aki_baselines)
JOIN silver_stays USING (stay_id) JOIN comorbidities_at_admission USING (stay_id)
