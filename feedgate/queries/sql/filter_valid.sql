WITH
-- include: employees
SELECT * EXCLUDE (file_path) FROM processed
WHERE emp_name_null_check_flag + emp_name_char_check_flag + dob_date_check_flag = 3
