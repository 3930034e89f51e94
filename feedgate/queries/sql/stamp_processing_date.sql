SELECT file_path, line_no, DATE '2025-05-26' AS processed_date, 2025 AS year, 5 AS month, 26 AS day FROM emp_rows
