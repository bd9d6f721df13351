-- uses: creatinine_spans, urine_spans, silver_aki_baselines
SELECT stay_id, charttime, valuenum AS current_scr, baseline_creatinine,
       rise >= 0.3 AS criteria_absolute_spike, ratio >= 1.5 AS criteria_relative_rolling,
       is_low AS criteria_urine_output, (rise >= 0.3 OR ratio >= 1.5 OR is_low) IS TRUE AS is_aki
FROM (FROM creatinine_spans LEFT JOIN silver_aki_baselines USING (stay_id))
FULL JOIN urine_spans USING (stay_id, charttime)
