-- uses: split_lines
SELECT file_name, line_no, status,
       nullif(cells[list_position(known, 'id')], '') AS id,
       nullif(cells[list_position(known, 'subject')], '') AS subject,
       nullif(cells[list_position(known, 'encounter')], '') AS encounter,
       nullif(cells[list_position(known, 'effectivedatetime')], '') AS effectivedatetime,
       nullif(cells[list_position(known, 'valuequantity')], '') AS valuequantity,
       nullif(cells[list_position(known, 'code')], '') AS code
FROM (SELECT *, if(status = 'ok', fields, NULL) AS cells, [lower(name) FOR name IN names] AS known FROM split_lines)
WHERE status NOT IN ('first', 'empty')
