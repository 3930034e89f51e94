WITH
-- include: employees
SELECT nullif(emp_id, '') AS employee_id, nullif(emp_name, '') AS employee_name, birth AS date_of_birth,
    amount AS salary, file_path, line_no
FROM checked
