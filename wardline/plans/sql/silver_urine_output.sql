-- uses: typed_readings
SELECT stay_id, charttime, valuenum AS urine_volume
FROM typed_readings
WHERE source = 'outputevents' AND regexp_matches(code, '226559|226560') AND stay_id <> '' AND valuenum IS NOT NULL
