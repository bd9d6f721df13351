SELECT id AS stay_id, @id(subject) AS patient_id, @time(opens) AS intime, @time(closes) AS outtime,
       @id(location) AS care_unit
FROM (SELECT *, @entry(period, start) AS opens, @entry(period, end) AS closes FROM encounters)
