-- uses: aki_onset
SELECT ever_spike, ever_ratio, ever_urine, count(*) AS stays, count(*) / sum(count(*)) OVER () AS share,
       median(hours_to_onset) AS median_hours_to_onset
FROM aki_onset JOIN (
    SELECT stay_id, bool_or(criteria_absolute_spike) IS TRUE AS ever_spike,
           bool_or(criteria_relative_rolling) IS TRUE AS ever_ratio, bool_or(criteria_urine_output) IS TRUE AS ever_urine
    FROM in_stay_labels GROUP BY stay_id
) USING (stay_id)
GROUP BY ever_spike, ever_ratio, ever_urine
