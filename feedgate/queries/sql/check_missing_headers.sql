WITH
-- include: vendors
SELECT file_path, contract_id,
    CASE WHEN missing <> [] THEN 'Missing headers: [''' || array_to_string(missing, ''', ''') || ''']' END AS error
FROM files WHERE readable AND contract_id IS NOT NULL
