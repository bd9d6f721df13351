-- uses: typed_readings
SELECT source, item_id, count(*) FILTER (contains(code, item_id)) AS substring_rows,
       count(*) FILTER (list_contains(codes, item_id)) AS exact_rows,
       count(*) FILTER (item_code = item_id) AS first_code_rows
FROM (
    SELECT 'chartevents' AS source, unnest(['226512', '220045', '220052', '51006']) AS item_id
    UNION ALL SELECT 'labevents', unnest(['50912', '220045', '220052', '51006'])
    UNION ALL SELECT 'outputevents', unnest(['226559', '226560'])
) LEFT JOIN typed_readings USING (source)
GROUP BY source, item_id
