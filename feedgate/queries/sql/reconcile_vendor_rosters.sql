WITH
-- include: employees
,
-- include: vendors
, rosters AS (
    SELECT file_path, line_no, landed_at,
        own_values[list_position(header, 'emp_id')] AS emp_id, own_values[list_position(header, 'emp_name')] AS emp_name,
        own_values[list_position(header, 'dob')] AS dob, own_values[list_position(header, 'salary')] AS pay
    FROM vendor_rows WHERE list_has_all(header, ['emp_id', 'emp_name', 'dob'])
),
from_feed AS (
    SELECT r.file_path, r.line_no, f.emp_name AS name, f.birth, f.amount
    FROM rosters r JOIN landed f ON f.emp_id = r.emp_id AND f.landed_at <= r.landed_at AND f.is_valid
    QUALIFY row_number() OVER (PARTITION BY r.file_path, r.line_no ORDER BY f.landed_at DESC, f.file_path DESC, f.line_no DESC) = 1
)
SELECT file_path, line_no, emp_id,
    CASE WHEN name IS NOT NULL THEN 'feed' WHEN employee_id IS NOT NULL THEN 'master' ELSE 'none' END AS source,
    coalesce(name, employee_name) AS record_name, coalesce(birth, date_of_birth) AS record_birth,
    translate(trim(emp_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(record_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_agrees,
    dob = strftime(record_birth, '%Y-%m-%d') AS birth_agrees,
    CASE WHEN regexp_full_match(pay, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(trim(pay) AS DOUBLE) END
        - CASE WHEN name IS NOT NULL THEN amount ELSE salary END AS salary_gap
FROM rosters LEFT JOIN from_feed USING (file_path, line_no) LEFT JOIN employee_master ON employee_id = emp_id
