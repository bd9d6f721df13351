-- uses: ruled_readings
SELECT measure, unit,
       CASE WHEN valuenum IS NULL THEN 'no_value' WHEN unit <> expected_unit THEN 'other_unit'
            WHEN valuenum < min_value THEN 'too_low' WHEN valuenum > max_value THEN 'too_high' ELSE 'ok' END AS verdict,
       count(*) AS readings, min(valuenum) AS lowest, max(valuenum) AS highest
FROM ruled_readings
GROUP BY ALL
