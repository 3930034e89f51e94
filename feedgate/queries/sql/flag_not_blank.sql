SELECT file_path, line_no, emp_name, (coalesce(emp_name, '') <> '')::INT AS emp_name_null_check_flag FROM emp_rows
