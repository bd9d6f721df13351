-- uses: creatinine_spans, urine_spans
WITH measured(criterion, stay_id, value) AS (
    SELECT 'spike', stay_id, rise FROM creatinine_spans
    UNION ALL SELECT 'ratio', stay_id, ratio FROM creatinine_spans
    UNION ALL SELECT 'urine', stay_id, rate FROM urine_spans WHERE waited
), thresholds(criterion, threshold) AS (
    SELECT 'spike', unnest([0.2, 0.3, 0.4, 0.5]::DOUBLE[])
    UNION ALL SELECT 'ratio', unnest([1.25, 1.5, 2, 3]::DOUBLE[])
    UNION ALL SELECT 'urine', unnest([0.3, 0.4, 0.5, 0.6]::DOUBLE[])
), judged AS (
    SELECT *, if(rounded, round(value, 9), value) AS compared,
           if(criterion = 'urine', compared < threshold, compared >= threshold) AS positive
    FROM (SELECT *, unnest([false, true]) AS rounded FROM thresholds) LEFT JOIN measured USING (criterion)
)
SELECT criterion, threshold, rounded, count(*) FILTER (positive) AS positive_rows,
       count(DISTINCT stay_id) FILTER (positive) AS positive_stays
FROM judged
GROUP BY criterion, threshold, rounded
