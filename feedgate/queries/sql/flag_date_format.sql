WITH
-- include: employees
SELECT file_path, line_no, dob, (birth IS NOT NULL)::INT AS dob_date_check_flag FROM checked
