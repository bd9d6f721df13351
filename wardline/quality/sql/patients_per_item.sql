-- uses: typed_readings
SELECT item_code, date_trunc('month', charttime)::DATE AS chart_month, count(*) AS readings,
       count(DISTINCT nullif(patient_id, '')) AS patients, count(DISTINCT nullif(stay_id, '')) AS stays
FROM typed_readings
WHERE source <> 'outputevents' AND item_code IS NOT NULL AND charttime IS NOT NULL
GROUP BY GROUPING SETS ((item_code, chart_month), (item_code))
