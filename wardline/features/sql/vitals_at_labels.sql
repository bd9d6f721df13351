-- uses: silver_kdigo_labels, silver_vitals
SELECT moment.stay_id, moment.charttime, is_aki,
       first(valuenum ORDER BY vital.charttime DESC, valuenum) FILTER (vital_type = 'heart_rate') AS heart_rate,
       max(vital.charttime) FILTER (vital_type = 'heart_rate') AS heart_rate_time,
       first(valuenum ORDER BY vital.charttime DESC, valuenum) FILTER (vital_type = 'map') AS mean_pressure,
       max(vital.charttime) FILTER (vital_type = 'map') AS mean_pressure_time,
       first(valuenum ORDER BY vital.charttime DESC, valuenum) FILTER (vital_type = 'bun') AS bun,
       max(vital.charttime) FILTER (vital_type = 'bun') AS bun_time
FROM (SELECT stay_id, charttime, bool_or(is_aki) AS is_aki FROM silver_kdigo_labels GROUP BY ALL) moment
LEFT JOIN silver_vitals vital
  ON vital.stay_id = moment.stay_id AND vital.charttime BETWEEN moment.charttime - INTERVAL 24 HOUR AND moment.charttime
WHERE moment.charttime IS NOT NULL
GROUP BY moment.stay_id, moment.charttime, is_aki
