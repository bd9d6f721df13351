-- uses: raw_cells
SELECT table_name, column_name, split_part(entry, '''', 2) AS key,
       CASE WHEN regexp_matches(entry, ':\s*[''"]') THEN 'text' WHEN regexp_matches(entry, ':\s*[\[{]') THEN 'nested'
            WHEN regexp_matches(entry, ':\s*(True|False)') THEN 'boolean'
            WHEN regexp_matches(entry, ':\s*None') THEN 'null'
            WHEN regexp_matches(entry, ':\s*[-+.0-9]') THEN 'number' ELSE 'other' END AS value_kind,
       count(*) AS occurrences
FROM (SELECT *, unnest(regexp_extract_all(cell, '''\w+'':\s*(None|True|False|[^\s,}])?')) AS entry
      FROM raw_cells WHERE cell[1] IN ('{', '['))
GROUP BY ALL
