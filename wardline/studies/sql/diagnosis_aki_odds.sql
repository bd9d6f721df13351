-- uses: labelled_stays, diagnosis_families
WITH counted AS (
    SELECT family,
           count(stay_id) FILTER (condition_rows IS NOT NULL AND onset_time IS NOT NULL) AS exposed_aki,
           count(stay_id) FILTER (condition_rows IS NOT NULL AND onset_time IS NULL) AS exposed_free,
           (SELECT count(onset_time) FROM labelled_stays) - exposed_aki AS unexposed_aki,
           (SELECT count(*) - count(onset_time) FROM labelled_stays) - exposed_free AS unexposed_free
    FROM (SELECT DISTINCT family FROM diagnosis_rules)
    LEFT JOIN diagnosis_families USING (family) LEFT JOIN labelled_stays USING (patient_id)
    GROUP BY family
), corrected AS (
    SELECT *, exposed_aki + 0.5e0 AS a, exposed_free + 0.5e0 AS b, unexposed_aki + 0.5e0 AS c, unexposed_free + 0.5e0 AS d,
           sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS error
    FROM counted
)
SELECT * EXCLUDE (a, b, c, d, error), a * d / (b * c) AS odds_ratio, odds_ratio * exp(-1.96 * error) AS ci_low,
       odds_ratio * exp(1.96 * error) AS ci_high
FROM corrected
