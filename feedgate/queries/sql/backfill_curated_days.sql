WITH
-- include: employees
, processing_days AS (SELECT file_path, landed_at::DATE AS processed_date FROM emp_files),
-- include: curated
SELECT * FROM curated
