-- uses: typed_readings
WITH binned AS (
    SELECT source, item_code, date_trunc('month', charttime)::DATE AS chart_month, count(*) OVER item AS total,
           5 * (rank() OVER (item ORDER BY valuenum) - 1 + count(*) OVER (item ORDER BY valuenum)) // total AS tenth
    FROM typed_readings
    WHERE item_code IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL
    WINDOW item AS (PARTITION BY source, item_code)
)
SELECT source, item_code, chart_month, readings, sum(abs(coalesce(found, 0) / readings - usual)) / 2 AS drift
FROM (SELECT source, item_code, chart_month, count(*) AS readings FROM binned GROUP BY ALL)
JOIN (SELECT source, item_code, tenth, count(*) / max(total) AS usual FROM binned GROUP BY ALL)
  USING (source, item_code)
LEFT JOIN (SELECT source, item_code, chart_month, tenth, count(*) AS found FROM binned GROUP BY ALL)
  USING (source, item_code, chart_month, tenth)
GROUP BY source, item_code, chart_month, readings
