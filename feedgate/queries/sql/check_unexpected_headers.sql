WITH
-- include: vendors
SELECT file_path, contract_id,
    CASE WHEN unexpected <> [] THEN 'Unexpected columns: [''' || array_to_string(unexpected, ''', ''') || ''']' END AS error
FROM files WHERE readable AND contract_id IS NOT NULL
