SELECT DISTINCT request_id, file_path, contract_id,
    regexp_matches(regexp_extract(file_path, '[^/]*$'), '^(?:' || file_name_pattern || ')') AS name_ok,
    CASE WHEN NOT name_ok THEN 'Invalid file name. Expected pattern: ' || file_name_pattern END AS error
FROM intake_requests LEFT JOIN vendor_contracts USING (contract_id)
WHERE contract_id IS NOT NULL
