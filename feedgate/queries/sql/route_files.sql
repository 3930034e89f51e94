WITH
-- include: vendors
SELECT file_path, file_name, contract_id,
    (SELECT count(*) FROM matches WHERE matches.file_path = files.file_path)::INT AS matching_contracts,
    CASE WHEN contract_id IS NULL THEN 'No matching vendor config for file: ' || file_name END AS error
FROM files
