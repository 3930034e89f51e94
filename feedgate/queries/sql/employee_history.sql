WITH
-- include: employees
, kept AS (
    SELECT * FROM landed WHERE is_valid AND emp_id <> ''
    QUALIFY row_number() OVER (PARTITION BY emp_id, landed_at ORDER BY file_path DESC, line_no DESC) = 1
),
filled AS (
    SELECT emp_id, landed_at, emp_name, birth,
        last_value(amount IGNORE NULLS) OVER (PARTITION BY emp_id ORDER BY landed_at) AS pay
    FROM kept
),
versions AS (
    SELECT * FROM filled
    WINDOW w AS (PARTITION BY emp_id ORDER BY landed_at)
    QUALIFY emp_name IS DISTINCT FROM lag(emp_name) OVER w OR birth <> lag(birth) OVER w
        OR pay IS DISTINCT FROM lag(pay) OVER w
)
SELECT emp_id AS employee_id, (row_number() OVER w)::INT AS version_no, emp_name AS employee_name,
    birth AS date_of_birth, pay AS salary, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY emp_id ORDER BY landed_at)
