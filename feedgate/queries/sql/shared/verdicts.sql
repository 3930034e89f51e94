verdicts AS (
    SELECT file_path, routes.contract_id,
        CASE
            WHEN routes.contract_id IS NULL THEN 'no_contract'
            WHEN files.file_path IS NULL THEN 'missing_file'
            WHEN header_line IS NULL THEN 'empty_file'
            WHEN named_gzip AND NOT readable THEN 'unreadable'
            WHEN missing <> [] THEN 'missing_headers'
            WHEN unexpected <> [] THEN 'unexpected_columns'
            WHEN compression_error IS NOT NULL THEN 'compression_mismatch'
            ELSE 'accepted'
        END AS outcome,
        CASE outcome
            WHEN 'no_contract' THEN 'No matching vendor config for file: ' || regexp_extract(paths.file_path, '[^/]*$')
            WHEN 'missing_file' THEN 'File does not exist: ' || paths.file_path
            WHEN 'empty_file' THEN 'File size is 0 bytes'
            WHEN 'unreadable' THEN 'Failed to read file'
            WHEN 'missing_headers' THEN 'Missing headers: [''' || array_to_string(missing, ''', ''') || ''']'
            WHEN 'unexpected_columns' THEN 'Unexpected columns: [''' || array_to_string(unexpected, ''', ''') || ''']'
            WHEN 'compression_mismatch' THEN compression_error
            ELSE ''
        END AS error
    FROM (SELECT file_path FROM deliveries UNION SELECT file_path FROM intake_requests) paths
    LEFT JOIN routes USING (file_path) LEFT JOIN files USING (file_path)
)
