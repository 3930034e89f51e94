WITH
-- include: vendors
SELECT file_path, line_no, contract_id, key_values, contract_values AS fields,
    count(*) OVER (PARTITION BY contract_id, key_values) AS versions
FROM vendor_rows WHERE accepted AND null_fields = [] AND list_count(key_values) = len(key_values)
QUALIFY row_number() OVER (PARTITION BY contract_id, key_values ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
