-- uses: silver_kdigo_labels
WITH positive AS (
    SELECT stay_id, charttime, bool_or(criteria_absolute_spike OR criteria_relative_rolling) AS creatinine,
           bool_or(criteria_urine_output) AS urine,
           (charttime > lag(charttime) OVER (PARTITION BY stay_id ORDER BY charttime) + INTERVAL 48 HOUR) IS NOT FALSE AS opens
    FROM silver_kdigo_labels WHERE is_aki GROUP BY stay_id, charttime
)
SELECT stay_id, episode_no, min(charttime) AS first_time, max(charttime) AS last_time, count(*) AS positive_times,
       bool_or(creatinine) IS TRUE AS by_creatinine, bool_or(urine) IS TRUE AS by_urine
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY stay_id ORDER BY charttime))::INT AS episode_no FROM positive)
GROUP BY stay_id, episode_no
