WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           if(is_header AND starts_with(line, chr(65279)), line[2:], line) || ',' AS terminated
    FROM extract_lines
), split AS (
    SELECT *, regexp_extract_all(terminated, '("([^"]|"")*"|[^",][^,]*|),', 1) AS written,
           if(array_to_string(written, ',') || ',' = terminated,
              [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) FOR field IN written], NULL) AS fields
    FROM marked
)
SELECT file_name, this.line_no, this.fields, header.fields AS names,
       CASE WHEN this.is_header THEN 'first'
            WHEN this.line = '' THEN 'empty'
            WHEN this.line = header.line THEN 'header'
            WHEN len(this.fields) = len(header.fields) THEN 'ok'
            ELSE 'malformed' END AS status
FROM split this JOIN split header USING (file_name)
WHERE header.is_header
