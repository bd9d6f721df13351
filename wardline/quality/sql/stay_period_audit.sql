-- uses: flatten_encounters
WITH judged AS (
    SELECT *, CASE WHEN intime IS NULL THEN 'no_start' WHEN outtime IS NULL THEN 'no_end'
                   WHEN outtime < intime THEN 'inverted' ELSE 'ok' END AS period_status
    FROM flatten_encounters
)
SELECT this.stay_id, this.patient_id, this.period_status,
       if(this.period_status = 'ok',
          count(*) FILTER (other.intime <= this.outtime AND this.intime <= other.outtime), NULL) AS overlapping_stays,
       if(this.period_status = 'ok',
          count(*) FILTER (other.intime - INTERVAL 7 DAY <= this.outtime AND this.intime - INTERVAL 7 DAY <= other.outtime),
          NULL) AS lookback_stays
FROM judged this LEFT JOIN judged other
  ON other.patient_id = this.patient_id AND other.patient_id <> '' AND other.stay_id <> this.stay_id
 AND other.period_status = 'ok'
GROUP BY this.stay_id, this.patient_id, this.period_status
