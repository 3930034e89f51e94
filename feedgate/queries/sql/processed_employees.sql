WITH
-- include: employees
SELECT * EXCLUDE (file_path) FROM processed
