-- uses: urine_spans
SELECT stay_id, lag(charttime) OVER (PARTITION BY stay_id ORDER BY charttime) AS gap_start, charttime AS gap_end,
       epoch(gap_end - gap_start) / 3600 AS gap_hours, sum(urine_volume) AS volume_after, is_low AS flagged_after
FROM urine_spans
WHERE charttime IS NOT NULL
GROUP BY stay_id, charttime, is_low
QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
