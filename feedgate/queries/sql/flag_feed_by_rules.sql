SELECT file_path, line_no,
    (coalesce(emp_id, '') <> '')::INT AS emp_id_null_check_flag,
    (coalesce(email, '') <> '')::INT AS email_null_check_flag,
    coalesce(regexp_matches(emp_id, '^[0-9]+$'), true)::INT AS emp_id_char_check_flag,
    coalesce(regexp_matches(email, '^[^@ ]+@[^@ ]+\.[^@ ]+$'), true)::INT AS email_char_check_flag,
    coalesce(regexp_matches(salary, '[0-9]'), true)::INT AS salary_char_check_flag,
    coalesce(regexp_full_match(dob, '\d{2}-\d{2}-\d{4}') AND try_strptime(dob, '%d-%m-%Y') IS NOT NULL, false)::INT
        AS dob_date_check_flag
FROM emp_rows
