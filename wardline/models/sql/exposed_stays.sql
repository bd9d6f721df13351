-- uses: drug_exposure_before_aki
SELECT drug_code, exposed_stays FROM drug_exposure_before_aki
