-- uses: silver_vitals
SELECT stay_id, sum(held) AS covered_minutes, sum(if(pressure < 65, held, 0)) AS low_minutes,
       sum(if(pressure < 65, (65 - pressure) * held, 0)) AS low_area,
       sum(pressure * held) / nullif(sum(held), 0) AS weighted_mean
FROM (
    SELECT stay_id, min(valuenum) AS pressure,
           least(120, epoch(lead(charttime, 1, outtime) OVER (PARTITION BY stay_id ORDER BY charttime) - charttime) / 60) AS held
    FROM silver_vitals JOIN flatten_encounters USING (stay_id)
    WHERE vital_type = 'map' AND charttime BETWEEN intime AND outtime
    GROUP BY stay_id, charttime, outtime
)
GROUP BY stay_id
