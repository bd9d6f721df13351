-- uses: flatten_medications, silver_urine_output
WITH touched AS (
    SELECT *, unnest(generate_series(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
    FROM flatten_medications
    WHERE stay_id <> '' AND dose IS NOT NULL AND dose_unit ILIKE 'ml' AND start_time <= end_time
), flows(stay_id, balance_day, given, passed) AS (
    SELECT stay_id, midnight::DATE, dose, 0 FROM touched WHERE start_time = end_time
    UNION ALL
    SELECT stay_id, midnight::DATE,
           dose * epoch(least(end_time, midnight + INTERVAL 1 DAY) - greatest(start_time, midnight))
                / epoch(end_time - start_time), 0
    FROM touched WHERE start_time < end_time AND midnight < end_time
    UNION ALL
    SELECT stay_id, charttime::DATE, 0, urine_volume FROM silver_urine_output WHERE charttime IS NOT NULL
)
SELECT stay_id, balance_day, sum(given) AS intake_ml, sum(passed) AS urine_ml, intake_ml - urine_ml AS balance_ml,
       sum(sum(given) - sum(passed)) OVER (PARTITION BY stay_id ORDER BY balance_day) AS running_balance_ml
FROM flows
GROUP BY stay_id, balance_day
