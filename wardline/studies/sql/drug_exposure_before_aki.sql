-- uses: stays_at_risk, flatten_medications
SELECT *, (exposed_aki / exposed_stays) / (nullif(other_aki, 0) / other_stays) AS risk_ratio
FROM (
    SELECT drug_code, count(DISTINCT stay_id) AS exposed_stays, count(DISTINCT stay_id) FILTER (later_aki) AS exposed_aki,
           (SELECT count(*) FROM stays_at_risk) - exposed_stays AS other_stays,
           (SELECT count(*) FROM stays_at_risk WHERE later_aki) - exposed_aki AS other_aki
    FROM stays_at_risk JOIN flatten_medications USING (stay_id)
    WHERE drug_code IS NOT NULL AND start_time BETWEEN intime AND intime + INTERVAL 24 HOUR
    GROUP BY drug_code
)
