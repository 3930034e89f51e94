WITH
-- include: vendors
SELECT file_path, contract_id, missing AS missing_headers, unexpected AS unexpected_headers,
    missing = [] AND unexpected = [] AND header <> expected_headers AS reordered
FROM files WHERE readable AND contract_id IS NOT NULL
