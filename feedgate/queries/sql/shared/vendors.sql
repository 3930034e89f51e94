split_lines AS (
    SELECT file_path, line_no, line_text,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END
        ) AS fields
    FROM (
        SELECT file_path, line_no, line_text FROM delivery_lines
        UNION ALL SELECT file_path, NULL, header_line FROM deliveries
    )
    WHERE trim(line_text, ' ') <> ''
),
stored AS (
    SELECT d.*, regexp_extract(file_path, '[^/]*$') AS file_name, file_path LIKE '%.gz' AS named_gzip,
        header_line IS NOT NULL AND named_gzip = (codec = 'gzip') AS readable,
        CASE WHEN readable AND h.fields IS NOT NULL THEN list_transform(h.fields, lambda name, i: CASE
            WHEN name = '' THEN '_c' || (i - 1)
            WHEN len(list_filter(h.fields, lambda other: lower(other) = lower(name))) > 1 THEN name || (i - 1)
            ELSE name END) ELSE [] END AS header
    FROM deliveries d LEFT JOIN (SELECT * FROM split_lines WHERE line_no IS NULL) h USING (file_path)
),
matches AS (
    SELECT file_path, contract_id
    FROM (
        SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name
        FROM (SELECT file_path FROM deliveries UNION SELECT file_path FROM intake_requests)
    )
    JOIN vendor_contracts ON regexp_matches(file_name, '^(?:' || file_name_pattern || ')')
),
routes AS (SELECT file_path, min(contract_id) AS contract_id FROM matches GROUP BY ALL),
files AS (
    SELECT stored.*, c.*,
        list_filter(expected_headers, lambda name: NOT list_contains(header, name)) AS missing,
        list_filter(header, lambda name: NOT list_contains(expected_headers, name)) AS unexpected,
        CASE
            WHEN compression = 'gzip' AND NOT named_gzip THEN 'Compression mismatch. Expected: gzip, Found: none'
            WHEN c.contract_id IS NOT NULL AND coalesce(compression, 'none') = 'none' AND named_gzip
                THEN 'Compression mismatch. Expected: none, Found: gzip'
        END AS compression_error,
        c.contract_id IS NOT NULL AND readable AND missing = [] AND unexpected = [] AND compression_error IS NULL
            AS accepted
    FROM stored LEFT JOIN routes USING (file_path) LEFT JOIN vendor_contracts c USING (contract_id)
),
vendor_rows AS (
    SELECT files.*, line_no, line_text, fields,
        list_transform(header, lambda name, i: nullif(fields[i], '')) AS own_values,
        list_transform(expected_headers, lambda name: own_values[list_position(header, name)]) AS contract_values,
        list_transform(primary_key, lambda name: own_values[list_position(header, name)]) AS key_values,
        list_filter(mandatory_fields, lambda name: own_values[list_position(header, name)] IS NULL) AS null_fields
    FROM files JOIN split_lines USING (file_path)
    WHERE header <> [] AND line_no IS NOT NULL
)
