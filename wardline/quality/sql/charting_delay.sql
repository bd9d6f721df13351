-- uses: typed_readings
SELECT source, date_trunc('month', charttime)::DATE AS chart_month, count(*) AS readings,
       count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 24 * 60) AS late_rows,
       list(delay ORDER BY delay)[ceil(count(*) / 2)::BIGINT] AS median_minutes,
       list(delay ORDER BY delay)[ceil(99 * count(*) / 100)::BIGINT] AS p99_minutes, max(delay) AS max_minutes
FROM (SELECT *, epoch(issued_at - charttime) / 60 AS delay FROM typed_readings)
WHERE delay IS NOT NULL
GROUP BY source, chart_month
