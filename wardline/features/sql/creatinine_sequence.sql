-- uses: silver_creatinine
SELECT stay_id, row_number() OVER in_order AS reading_no, charttime, valuenum,
       lag(valuenum) OVER in_order AS previous_value,
       epoch(charttime - lag(charttime) OVER in_order) / 3600 AS hours_since_previous
FROM silver_creatinine
WINDOW in_order AS (PARTITION BY stay_id ORDER BY charttime, valuenum)
