-- uses: silver_creatinine, silver_urine_output, silver_vitals
WITH marked AS (
    SELECT *, row_no IN (SELECT row_no FROM fitting_stays) AS fits FROM typed_readings
), inputs(table_name, wanted, valuenum, placed) AS (
    SELECT 'silver_creatinine', contains(code, '50912'), valuenum, fits FROM marked WHERE source = 'labevents'
    UNION ALL
    SELECT 'silver_urine_output', regexp_matches(code, '226559|226560'), valuenum, (stay_id <> '') IS TRUE
    FROM marked WHERE source = 'outputevents'
    UNION ALL
    SELECT 'silver_vitals', regexp_matches(code, '220045|220052|51006'), valuenum, coalesce(stay_id <> '', fits)
    FROM marked WHERE source <> 'outputevents'
), sizes(table_name, silver_rows) AS (
    SELECT 'silver_creatinine', count(*) FROM silver_creatinine
    UNION ALL SELECT 'silver_urine_output', count(*) FROM silver_urine_output
    UNION ALL SELECT 'silver_vitals', count(*) FROM silver_vitals
)
SELECT table_name, count(placed) AS raw_rows, count(placed) FILTER (wanted IS NOT TRUE) AS other_item_rows,
       count(*) FILTER (wanted AND valuenum IS NULL) AS no_value_rows,
       count(valuenum) FILTER (wanted AND NOT placed) AS no_stay_rows,
       count(valuenum) FILTER (wanted AND placed) AS kept_rows, silver_rows - kept_rows AS extra_rows, silver_rows
FROM sizes LEFT JOIN inputs USING (table_name)
GROUP BY table_name, silver_rows
