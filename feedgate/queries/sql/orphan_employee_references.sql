WITH
-- include: vendors
, reported AS (SELECT *, own_values[list_position(header, 'emp_id')] AS emp_id FROM vendor_rows WHERE accepted)
SELECT contract_id, emp_id, count(*) AS row_count, count(DISTINCT file_path) AS files, min(landed_at) AS first_seen_at
FROM reported
ANTI JOIN (SELECT emp_id FROM emp_rows UNION SELECT employee_id FROM employee_master) USING (emp_id)
WHERE emp_id IS NOT NULL
GROUP BY ALL
