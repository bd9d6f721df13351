-- uses: silver_vitals
WITH grid AS (
    SELECT stay_id, intime, outtime, unnest(generate_series(intime, outtime, INTERVAL 1 HOUR)) AS hour_start
    FROM flatten_encounters WHERE intime <= outtime
), means AS (
    SELECT grid.stay_id, (epoch(hour_start - intime) / 3600)::INT AS hour_no, hour_start, count(valuenum) AS readings,
           avg(valuenum) FILTER (vital_type = 'heart_rate') AS pulse,
           avg(valuenum) FILTER (vital_type = 'map') AS pressure,
           avg(valuenum) FILTER (vital_type = 'bun') AS urea
    FROM grid LEFT JOIN silver_vitals vital
      ON vital.stay_id = grid.stay_id AND charttime BETWEEN hour_start AND outtime
     AND charttime < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT stay_id, hour_no, hour_start, readings, last_value(pulse IGNORE NULLS) OVER so_far AS heart_rate,
       last_value(pressure IGNORE NULLS) OVER so_far AS mean_pressure, last_value(urea IGNORE NULLS) OVER so_far AS bun
FROM means
WINDOW so_far AS (PARTITION BY stay_id ORDER BY hour_no)
