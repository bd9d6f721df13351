-- uses: labelled_stays
WITH ends AS (
    SELECT *, ceil(epoch(coalesce(onset_time, outtime) - intime) / 3600)::BIGINT AS stay_hour FROM labelled_stays
)
SELECT *, product(1 - onsets / at_risk) OVER (PARTITION BY history_ckd ORDER BY stay_hour) AS survival
FROM (
    SELECT history_ckd, stay_hour,
           (SELECT count(*) FROM ends other
            WHERE other.history_ckd = this.history_ckd AND other.stay_hour >= this.stay_hour) AS at_risk,
           count(onset_time) AS onsets, count(*) - count(onset_time) AS censored
    FROM ends this GROUP BY history_ckd, stay_hour
)
