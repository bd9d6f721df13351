SELECT *, @id(subject) AS patient_id, @id(encounter) AS stay_id, @time(effectivedatetime) AS charttime,
       @value(valuequantity) AS valuenum, @entry(valuequantity, unit) AS unit, @codes(code) AS codes,
       codes[1] AS item_code, @time(issued) AS issued_at, row_number() OVER () AS row_no
FROM (
    SELECT 'chartevents' AS source, * FROM chartevents
    UNION ALL BY NAME SELECT 'labevents' AS source, * FROM labevents
    UNION ALL BY NAME SELECT 'outputevents' AS source, * FROM outputevents
)
