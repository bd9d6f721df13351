-- uses: aki_incidence_cube
SELECT care_unit, stays, aki_stays FROM aki_incidence_cube WHERE totals = '0111'
