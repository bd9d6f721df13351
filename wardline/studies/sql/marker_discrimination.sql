-- uses: stays_at_risk, first_day_summary
WITH measured AS (
    FROM (SELECT later_aki, age::DOUBLE AS age, admission_weight, heart_rate_max, map_min, bun_max, creatinine_max, urine_total
          FROM stays_at_risk JOIN first_day_summary USING (stay_id))
    UNPIVOT (value FOR marker IN (COLUMNS(* EXCLUDE later_aki)))
)
SELECT marker, count(*) FILTER (later_aki) AS cases, count(*) FILTER (NOT later_aki) AS controls,
       (SELECT avg((sign(ill.value - well.value) + 1) / 2) FROM measured ill JOIN measured well USING (marker)
        WHERE ill.marker = markers.marker AND ill.later_aki AND NOT well.later_aki) AS auc
FROM unnest(['age', 'admission_weight', 'heart_rate_max', 'map_min', 'bun_max', 'creatinine_max', 'urine_total']) markers(marker)
LEFT JOIN measured USING (marker)
GROUP BY markers.marker
