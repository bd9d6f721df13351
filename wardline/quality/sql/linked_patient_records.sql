-- uses: flatten_encounters
WITH RECURSIVE links AS (
    FROM (SELECT id, split_part(unnest(regexp_extract_all(link, '''reference'':\s*''([^'']*)''', 1)), '/', 2) AS other
          FROM patients)
    WHERE other IN (SELECT id FROM patients)
), reached(patient_id, member) AS (
    SELECT id, id FROM patients
    UNION
    SELECT patient_id, other FROM reached JOIN (FROM links UNION SELECT other, id FROM links) ON member = id
)
SELECT reached.patient_id, min(member) AS person_id, count(DISTINCT member) AS record_count, count(stay_id) AS stay_count
FROM reached LEFT JOIN flatten_encounters stay ON stay.patient_id = member
GROUP BY reached.patient_id
