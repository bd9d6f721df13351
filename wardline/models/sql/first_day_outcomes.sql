-- uses: stays_at_risk
SELECT stay_id, intime >= TIMESTAMP '2151-07-01' AS held_out, later_aki FROM stays_at_risk
