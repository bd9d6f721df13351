-- uses: typed_readings
SELECT *,
       CASE WHEN contains(code, '220045') THEN 'heart_rate'
            WHEN contains(code, '220052') THEN 'map'
            WHEN contains(code, '51006') THEN 'bun' END AS vital_type
FROM typed_readings
WHERE source <> 'outputevents' AND vital_type IS NOT NULL AND valuenum IS NOT NULL
