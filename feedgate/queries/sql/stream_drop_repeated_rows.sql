WITH
-- include: employees
SELECT DISTINCT emp_id, emp_name, dob, email, salary FROM processed
