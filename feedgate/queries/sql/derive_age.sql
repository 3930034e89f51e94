WITH
-- include: employees
SELECT file_path, line_no, birth AS date_of_birth, trunc((DATE '2025-05-26' - birth) / 365.25)::INT AS age
FROM checked WHERE is_valid
