WITH
-- include: employees
SELECT emp_id, count(*) AS row_count, count(DISTINCT file_path) AS files,
    count(DISTINCT lower(trim(regexp_replace(emp_name, ' +', ' ', 'g')))) AS distinct_names,
    count(DISTINCT birth) AS distinct_births, min(birth) AS earliest_birth, max(birth) AS latest_birth
FROM checked WHERE is_valid AND emp_id <> ''
GROUP BY emp_id HAVING distinct_names > 1 OR distinct_births > 1
