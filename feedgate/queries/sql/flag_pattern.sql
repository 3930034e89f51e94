SELECT file_path, line_no, emp_name,
    coalesce(regexp_full_match(emp_name, '[a-zA-Z ]+'), true)::INT AS emp_name_char_check_flag
FROM emp_rows
