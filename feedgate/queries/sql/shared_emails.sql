SELECT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
    count(DISTINCT emp_id) AS employees, count(*) AS row_count, count(DISTINCT file_path) AS files,
    min(emp_id) AS first_emp_id, max(emp_id) AS last_emp_id
FROM emp_rows WHERE emp_id <> '' AND trim(email, ' ') <> ''
GROUP BY address HAVING employees > 1
