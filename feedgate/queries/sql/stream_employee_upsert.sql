WITH
-- include: employees
SELECT emp_id AS employee_id, emp_name AS employee_name, birth AS date_of_birth, amount AS salary, landed_at,
    count(*) OVER (PARTITION BY emp_id) AS rows_seen
FROM landed WHERE is_valid AND emp_id <> ''
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
