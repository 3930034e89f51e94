WITH
-- include: employees
SELECT file_path, site, count(line_no) AS row_count,
    count(*) FILTER (NOT name_present) AS blank_names,
    count(*) FILTER (NOT name_letters) AS bad_names,
    count(line_no) FILTER (birth IS NULL) AS bad_dates,
    count(*) FILTER (is_valid) AS valid_rows,
    valid_rows / nullif(row_count, 0) AS pass_rate
FROM emp_files LEFT JOIN checked USING (file_path)
GROUP BY file_path, site
