WITH
-- include: employees
SELECT file_path, line_no, emp_id, emp_name, dob, email, salary,
    list_filter([
        CASE WHEN NOT name_present THEN 'name_blank' END,
        CASE WHEN NOT name_letters THEN 'name_chars' END,
        CASE WHEN birth IS NULL THEN 'dob_format' END
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM checked WHERE NOT is_valid
