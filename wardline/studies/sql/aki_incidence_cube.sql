-- uses: labelled_stays
SELECT concat(grouping(care_unit), grouping(gender), grouping(age_band), grouping(history_ckd)) AS totals,
       care_unit, gender, age_band, history_ckd, count(*) AS stays, count(DISTINCT patient_id) AS patients,
       count(onset_time) AS aki_stays, count(onset_time) / count(*) AS incidence
FROM (SELECT stay.*, care_unit, (10 * floor(age / 10))::BIGINT AS age_band
      FROM labelled_stays stay JOIN flatten_encounters USING (stay_id))
GROUP BY CUBE (care_unit, gender, age_band, history_ckd)
HAVING count(*) > 0
