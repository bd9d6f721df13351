-- uses: silver_stays
SELECT stay_id, admission_weight, (admission_weight BETWEEN 20 AND 350) IS NOT TRUE AS imputed FROM silver_stays
