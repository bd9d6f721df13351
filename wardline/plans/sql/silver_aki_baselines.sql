-- uses: silver_creatinine
SELECT stay_id, first(valuenum ORDER BY charttime, valuenum) AS baseline_creatinine
FROM silver_creatinine JOIN flatten_encounters USING (stay_id)
WHERE charttime BETWEEN intime - INTERVAL 7 DAY AND intime + INTERVAL 24 HOUR
GROUP BY stay_id
