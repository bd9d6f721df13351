-- uses: silver_stays, silver_kdigo_labels, silver_vitals
SELECT sha256('release-1:stay:' || s.stay_id) AS stay_id, sha256('release-1:patient:' || s.patient_id) AS patient_id,
       CASE WHEN age > 89 THEN 90 ELSE age END AS age, intime - shift AS intime, outtime - shift AS outtime,
       (SELECT count(*) FROM silver_kdigo_labels l WHERE l.stay_id = s.stay_id) AS label_rows,
       (SELECT count(*) FROM silver_vitals v WHERE v.stay_id = s.stay_id) AS vital_rows,
       (SELECT min(charttime) FROM silver_kdigo_labels l WHERE l.stay_id = s.stay_id AND is_aki) - shift
           AS first_aki_time
FROM (
    SELECT *, to_days((1 + ('0x' || left(sha256('release-1:shift:' || patient_id), 8))::BIGINT % 365)::INT) AS shift
    FROM silver_stays WHERE patient_id != ''
) s
