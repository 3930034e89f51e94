WITH
-- include: employees
, people AS (
    SELECT DISTINCT emp_id, birth, lower(trim(regexp_replace(emp_name, ' +', ' ', 'g'))) AS name
    FROM checked WHERE is_valid AND emp_id <> '' AND trim(emp_name) <> ''
)
SELECT a.emp_id AS emp_id_a, b.emp_id AS emp_id_b, min(levenshtein(a.name, b.name))::INT AS name_distance
FROM people a JOIN people b ON a.birth = b.birth AND a.emp_id < b.emp_id
WHERE abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1
GROUP BY ALL
