-- uses: ruled_readings
SELECT source, id, charttime, valuenum, unit, rule_id, measure FROM ruled_readings
