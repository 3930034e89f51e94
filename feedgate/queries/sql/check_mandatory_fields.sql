WITH
-- include: vendors
SELECT file_path, line_no, contract_id, null_fields FROM vendor_rows WHERE contract_id IS NOT NULL AND null_fields <> []
