-- uses: split_lines
WITH headers AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM split_lines WHERE status = 'first'
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM split_lines WHERE status = 'ok'
), filled AS (
    SELECT *, NOT regexp_matches(cell, '^[+-]?0\d') AS unpadded, @time(cell) IS NOT NULL AS is_time
    FROM cells WHERE cell <> ''
)
SELECT file_name, column_no, column_name,
       CASE WHEN count(cell) = 0 OR bool_or(cell <> trim(cell, ' ')) THEN 'string'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(unpadded AND regexp_full_match(cell, '[+-]?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(unpadded AND regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(is_time AND length(cell) = 10) THEN 'date'
            WHEN bool_and(is_time) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_values
FROM headers LEFT JOIN filled USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
