-- uses: labelled_stays
SELECT stay_id, score_time, intime >= TIMESTAMP '2151-07-01' AS held_out,
       (onset_time <= score_time + INTERVAL 12 HOUR) IS TRUE AS aki_in_12h
FROM (SELECT *, unnest(generate_series(intime, outtime, INTERVAL 6 HOUR)) AS score_time FROM labelled_stays)
WHERE score_time > intime AND score_time < outtime AND (onset_time IS NULL OR score_time < onset_time)
