-- uses: silver_kdigo_labels, silver_vitals, silver_comorbidities
SELECT table_name, row_count, key_count, list_sum(cells)::BIGINT AS filled_cells, coalesce(added, 0)::DOUBLE AS value_sum
FROM (
    SELECT 'silver_stays', count(*), count(DISTINCT stay_id), list_value(unpack(count(COLUMNS(*)))), sum(admission_weight)
    FROM silver_stays
    UNION ALL
    SELECT 'silver_creatinine', count(*), count(DISTINCT stay_id), list_value(unpack(count(COLUMNS(*)))), sum(valuenum)
    FROM silver_creatinine
    UNION ALL
    SELECT 'silver_urine_output', count(*), count(DISTINCT stay_id), list_value(unpack(count(COLUMNS(*)))), sum(urine_volume)
    FROM silver_urine_output
    UNION ALL
    SELECT 'silver_aki_baselines', count(*), count(DISTINCT stay_id), list_value(unpack(count(COLUMNS(*)))), sum(baseline_creatinine)
    FROM silver_aki_baselines
    UNION ALL
    SELECT 'silver_kdigo_labels', count(*), count(DISTINCT stay_id), list_value(unpack(count(COLUMNS(*)))), sum(is_aki::INT)
    FROM silver_kdigo_labels
    UNION ALL
    SELECT 'silver_vitals', count(*), count(DISTINCT stay_id), list_value(unpack(count(COLUMNS(*)))), sum(valuenum)
    FROM silver_vitals
    UNION ALL
    SELECT 'silver_comorbidities', count(*), count(DISTINCT patient_id), list_value(unpack(count(COLUMNS(*)))),
           sum(list_sum(list_value(*COLUMNS('history_.*'))))
    FROM silver_comorbidities
) measured(table_name, row_count, key_count, cells, added)
