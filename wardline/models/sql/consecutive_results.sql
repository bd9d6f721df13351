-- uses: silver_creatinine
SELECT stay_id, charttime, max(valuenum) AS current_value, lead(charttime) OVER in_order AS next_time,
       lead(max(valuenum)) OVER in_order AS next_value, intime >= TIMESTAMP '2151-07-01' AS held_out
FROM silver_creatinine JOIN flatten_encounters USING (stay_id)
WHERE valuenum BETWEEN 0.1 AND 25
GROUP BY stay_id, charttime, intime
WINDOW in_order AS (PARTITION BY stay_id ORDER BY charttime)
QUALIFY next_time <= charttime + INTERVAL 48 HOUR
