SELECT table_name, lower(name) AS column_name, cell
FROM (
    SELECT 'patients' AS table_name, * FROM patients UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'encounters', * FROM encounters UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'conditions', * FROM conditions UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'chartevents', * FROM chartevents UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'labevents', * FROM labevents UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'outputevents', * FROM outputevents UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'medications', * FROM medications UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
