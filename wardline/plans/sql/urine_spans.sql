-- uses: silver_urine_output, silver_stays
WITH sums AS (
    SELECT stay_id, moment.charttime AS ending,
           sum(urine_volume) FILTER (coalesce(past.charttime >= moment.charttime - INTERVAL 6 HOUR, true)) AS volume_6h,
           sum(urine_volume) FILTER (past.charttime >= moment.charttime - INTERVAL 12 HOUR) AS volume_12h,
           sum(urine_volume) AS volume_24h
    FROM (SELECT DISTINCT stay_id, charttime FROM silver_urine_output) moment
    JOIN silver_urine_output past USING (stay_id)
    WHERE past.charttime BETWEEN moment.charttime - INTERVAL 24 HOUR AND moment.charttime
       OR (past.charttime IS NULL AND moment.charttime IS NULL)
    GROUP BY stay_id, moment.charttime
)
SELECT *, nullif(admission_weight, 0) AS kg, volume_6h / kg / 6 AS rate,
       charttime >= intime + INTERVAL 6 HOUR AS waited, rate < 0.5 AND waited AS is_low
FROM silver_urine_output JOIN sums USING (stay_id) LEFT JOIN silver_stays USING (stay_id)
WHERE ending IS NOT DISTINCT FROM charttime
