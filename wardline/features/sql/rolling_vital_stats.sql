-- uses: silver_vitals
SELECT DISTINCT ON (stay_id, vital_type, charttime)
       stay_id, vital_type, charttime, count(*) OVER span AS readings, avg(valuenum) OVER span AS mean_value,
       min(valuenum) OVER span AS min_value, max(valuenum) OVER span AS max_value
FROM silver_vitals
WHERE charttime IS NOT NULL
WINDOW span AS (PARTITION BY stay_id, vital_type ORDER BY charttime RANGE INTERVAL 6 HOUR PRECEDING)
