WITH
-- include: employees
, updates AS (
    SELECT emp_id AS employee_id,
        last(emp_name ORDER BY landed_at, file_path, line_no) AS new_name,
        last(birth ORDER BY landed_at, file_path, line_no) AS new_birth,
        last(amount ORDER BY landed_at, file_path, line_no) FILTER (amount IS NOT NULL) AS new_salary
    FROM landed WHERE is_valid AND emp_id <> ''
    GROUP BY ALL
),
merged AS (
    SELECT employee_id, coalesce(new_name, m.employee_name) AS name, coalesce(new_birth, m.date_of_birth) AS birth,
        coalesce(new_salary, m.salary) AS amount, processed_date,
        CASE
            WHEN m.employee_name IS NULL THEN 'inserted'
            WHEN name <> m.employee_name OR birth <> m.date_of_birth OR amount IS DISTINCT FROM m.salary THEN 'updated'
            ELSE 'unchanged'
        END AS change
    FROM employee_master m FULL JOIN updates USING (employee_id)
)
SELECT employee_id, name AS employee_name, birth AS date_of_birth, amount AS salary,
    CASE WHEN change = 'unchanged' THEN processed_date ELSE DATE '2025-05-26' END AS processed_date, change
FROM merged
