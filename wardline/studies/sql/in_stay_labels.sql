-- uses: silver_kdigo_labels
SELECT * FROM silver_kdigo_labels JOIN silver_stays USING (stay_id) WHERE charttime BETWEEN intime AND outtime
