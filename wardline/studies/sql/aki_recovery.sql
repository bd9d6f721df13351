-- uses: aki_onset
WITH results AS (
    SELECT stay_id, baseline_creatinine, charttime, valuenum, valuenum / baseline_creatinine >= 1.5 AS high
    FROM silver_creatinine JOIN aki_onset USING (stay_id) JOIN silver_aki_baselines USING (stay_id)
    WHERE charttime >= onset_time AND baseline_creatinine > 0
), marked AS (
    SELECT *, first_value(charttime) OVER (PARTITION BY stay_id ORDER BY valuenum DESC, charttime) AS peak_time,
           bool_or(high) OVER (PARTITION BY stay_id ORDER BY charttime DESC) AS high_from_here
    FROM results
)
SELECT stay_id, baseline_creatinine, max(valuenum) AS peak_creatinine, peak_time,
       min(charttime) FILTER (charttime > peak_time AND NOT high_from_here) AS recovery_time,
       last(valuenum ORDER BY charttime, valuenum) AS last_creatinine
FROM marked
GROUP BY stay_id, baseline_creatinine, peak_time
