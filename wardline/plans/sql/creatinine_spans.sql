-- uses: silver_creatinine
SELECT *, valuenum - min_48h AS rise, valuenum / nullif(min_7d, 0) AS ratio
FROM silver_creatinine JOIN (
    SELECT stay_id, moment.charttime,
           min(past.valuenum) FILTER (past.charttime >= moment.charttime - INTERVAL 48 HOUR) AS min_48h,
           min(past.valuenum) AS min_7d
    FROM silver_creatinine moment JOIN silver_creatinine past USING (stay_id)
    WHERE past.charttime BETWEEN moment.charttime - INTERVAL 7 DAY AND moment.charttime
    GROUP BY stay_id, moment.charttime
) USING (stay_id, charttime)
