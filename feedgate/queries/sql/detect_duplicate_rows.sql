WITH
-- include: vendors
SELECT file_path, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS copies
FROM vendor_rows GROUP BY file_path, own_values HAVING copies > 1
