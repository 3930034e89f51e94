WITH cells AS (
    SELECT site, header_names,
        unnest(['emp_id', 'emp_name', 'dob', 'email', 'salary']) AS column_name,
        nullif(unnest([emp_id, emp_name, dob, email, salary]), '') AS value
    FROM emp_rows JOIN emp_files USING (file_path)
),
commonest AS (
    SELECT site, column_name, value AS top_value, count(*) AS uses FROM cells WHERE value IS NOT NULL
    GROUP BY site, column_name, value
    QUALIFY row_number() OVER (PARTITION BY site, column_name ORDER BY uses DESC, value) = 1
)
SELECT site, column_name, count(*) AS row_count,
    count(*) FILTER (NOT list_contains(header_names, column_name)) AS absent_rows,
    count(*) FILTER (list_contains(header_names, column_name) AND value IS NULL) AS blank_rows,
    count(DISTINCT value) AS distinct_values, min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    top_value, coalesce(uses, 0) AS top_count
FROM cells LEFT JOIN commonest USING (site, column_name)
GROUP BY site, column_name, top_value, uses
