WITH
-- include: vendors
SELECT file_path, contract_id, compression_error AS error FROM files
