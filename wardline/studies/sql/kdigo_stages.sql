-- uses: in_stay_labels
WITH by_creatinine AS (
    SELECT stay_id, charttime,
           max(CASE WHEN ratio >= 3 OR (valuenum >= 4 AND (rise >= 0.3 OR ratio >= 1.5)) THEN 3 WHEN ratio >= 2 THEN 2
                    WHEN rise >= 0.3 OR ratio >= 1.5 THEN 1 ELSE 0 END) AS creatinine_stage
    FROM creatinine_spans GROUP BY ALL
), rates AS (
    SELECT *, if(charttime >= intime + INTERVAL 12 HOUR, volume_12h / kg / 12, NULL) AS rate_12h,
           if(charttime >= intime + INTERVAL 24 HOUR, volume_24h / kg / 24, NULL) AS rate_24h
    FROM urine_spans WHERE kg IS NOT NULL
), by_urine AS (
    SELECT DISTINCT stay_id, charttime,
           CASE WHEN rate_24h < 0.3 OR rate_12h <= 0 THEN 3 WHEN rate_12h < 0.5 THEN 2 WHEN is_low THEN 1 ELSE 0 END AS urine_stage
    FROM rates
)
SELECT *, greatest(coalesce(creatinine_stage, 0), coalesce(urine_stage, 0)) AS stage
FROM (SELECT DISTINCT stay_id, charttime FROM in_stay_labels)
LEFT JOIN by_creatinine USING (stay_id, charttime) LEFT JOIN by_urine USING (stay_id, charttime)
