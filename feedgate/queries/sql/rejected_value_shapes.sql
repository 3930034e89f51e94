WITH
-- include: employees
, rejected AS (
    SELECT 'emp_name' AS column_name, emp_name AS value, file_path FROM checked WHERE NOT name_letters
    UNION ALL SELECT 'dob', dob, file_path FROM checked WHERE dob <> '' AND birth IS NULL
)
SELECT column_name, regexp_replace(regexp_replace(value, '[a-zA-Z]+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT file_path) AS files, min(value) AS example
FROM rejected GROUP BY ALL
