-- uses: labelled_stays
SELECT stay_id, intime, onset_time IS NOT NULL AS later_aki
FROM labelled_stays
WHERE outtime > intime + INTERVAL 24 HOUR AND (onset_time IS NULL OR onset_time > intime + INTERVAL 24 HOUR)
