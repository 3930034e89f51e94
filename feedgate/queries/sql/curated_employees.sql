WITH
-- include: employees
, processing_days AS (SELECT file_path, DATE '2025-05-26' AS processed_date FROM emp_files),
-- include: curated
SELECT * FROM curated
