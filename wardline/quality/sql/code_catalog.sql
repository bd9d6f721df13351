WITH cells AS (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT 'conditions' AS source, code AS cell FROM conditions
        UNION ALL SELECT 'chartevents', code FROM chartevents
        UNION ALL SELECT 'labevents', code FROM labevents
        UNION ALL SELECT 'outputevents', code FROM outputevents
        UNION ALL SELECT 'medications', medicationcodeableconcept FROM medications
    )
), codings AS (
    SELECT row_no, source, @entry(coding, system) AS code_system, @codes(coding)[1] AS code,
           nullif(regexp_extract(coding, '''display'':\s*(''[^'']*''|"[^"]*")?', 1)[2:-2], '') AS name
    FROM (SELECT row_no, source, unnest(regexp_extract_all(cell, '\{[^{}]*\}')) AS coding FROM cells)
)
SELECT source, code_system, code, first(name ORDER BY uses DESC, name) AS display, count(DISTINCT row_no) AS row_count
FROM (SELECT *, count(name) OVER (PARTITION BY source, code_system, code, name) AS uses FROM codings)
WHERE code IS NOT NULL
GROUP BY source, code_system, code
