-- uses: in_stay_labels
WITH counted AS (
    SELECT stay_id, stay.intime, count(is_aki) AS label_rows, count(*) FILTER (is_aki) AS aki_rows,
           min(charttime) FILTER (is_aki) AS onset_time
    FROM silver_stays stay LEFT JOIN in_stay_labels USING (stay_id)
    GROUP BY ALL
)
SELECT stay_id, label_rows, aki_rows, onset_time, epoch(onset_time - intime) / 3600 AS hours_to_onset,
       (SELECT CASE WHEN count(*) = 0 THEN NULL
                    WHEN bool_or(criteria_urine_output) IS NOT TRUE THEN 'creatinine'
                    WHEN bool_or(criteria_absolute_spike OR criteria_relative_rolling) THEN 'both'
                    ELSE 'urine' END
        FROM silver_kdigo_labels label WHERE label.stay_id = counted.stay_id AND charttime = onset_time) AS onset_cause,
       EXISTS (FROM silver_kdigo_labels label
               WHERE label.stay_id = counted.stay_id AND is_aki AND charttime < intime) AS aki_before_admission
FROM counted
