-- uses: in_stay_labels
WITH RECURSIVE positive AS (
    SELECT DISTINCT stay_id, charttime FROM in_stay_labels WHERE is_aki
), alerts(stay_id, alert_no, alert_time) AS (
    SELECT stay_id, 1, min(charttime) FROM positive GROUP BY stay_id
    UNION ALL
    SELECT stay_id, alert_no + 1, min(charttime) FROM alerts JOIN positive USING (stay_id)
    WHERE charttime >= alert_time + INTERVAL 12 HOUR GROUP BY stay_id, alert_no
)
SELECT stay_id, alert_no, alert_time,
       count(*) FILTER (charttime > alert_time AND charttime < alert_time + INTERVAL 12 HOUR) AS suppressed_times
FROM alerts JOIN positive USING (stay_id)
GROUP BY stay_id, alert_no, alert_time
