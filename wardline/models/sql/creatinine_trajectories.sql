-- uses: silver_aki_baselines
SELECT stay_id, max(ratio) FILTER (day_no = 0) AS ratio_day1, max(ratio) FILTER (day_no = 1) AS ratio_day2,
       max(ratio) FILTER (day_no = 2) AS ratio_day3
FROM (
    SELECT stay_id, floor(epoch(charttime - intime) / 86400) AS day_no,
           least(5, greatest(0, valuenum / baseline_creatinine)) AS ratio
    FROM silver_creatinine JOIN silver_aki_baselines USING (stay_id) JOIN flatten_encounters USING (stay_id)
    WHERE baseline_creatinine > 0 AND day_no BETWEEN 0 AND 2
)
GROUP BY stay_id
HAVING count(DISTINCT day_no) = 3
