-- uses: silver_creatinine, silver_vitals
SELECT result.stay_id, result.charttime, result.valuenum AS creatinine, urea.charttime AS bun_time,
       urea.valuenum AS bun, if(creatinine > 0, bun / creatinine, NULL) AS ratio
FROM (SELECT *, row_number() OVER () AS row_no FROM silver_creatinine) result
LEFT JOIN (FROM silver_vitals WHERE vital_type = 'bun') urea
  ON urea.stay_id = result.stay_id
 AND urea.charttime BETWEEN result.charttime - INTERVAL 6 HOUR AND result.charttime + INTERVAL 6 HOUR
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY abs(epoch_us(urea.charttime) - epoch_us(result.charttime)), bun_time, bun) = 1
