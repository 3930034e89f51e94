WITH
-- include: vendors
SELECT file_path, min(line_no) AS first_line_no, key_values, count(*) AS row_count,
    count(DISTINCT own_values) AS distinct_rows
FROM vendor_rows WHERE contract_id IS NOT NULL AND list_has_all(header, primary_key)
GROUP BY file_path, key_values HAVING row_count > 1
