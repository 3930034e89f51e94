WITH
-- include: employees
SELECT file_path, line_no,
    list_filter([
        CASE WHEN trim(coalesce(emp_id, ''), ' ') = '' THEN 'no_id' END,
        CASE WHEN trim(emp_name, ' ') = '' THEN 'spaces_name' END,
        CASE WHEN birth > DATE '2025-05-26' THEN 'future_birth' END,
        CASE WHEN trunc((DATE '2025-05-26' - birth) / 365.25) > 100 THEN 'over_100' END,
        CASE WHEN salary <> '' AND amount IS NULL THEN 'salary_lost' END,
        CASE WHEN amount < 0 THEN 'salary_negative' END
    ], lambda defect: defect IS NOT NULL) AS defects
FROM checked WHERE is_valid AND defects <> []
