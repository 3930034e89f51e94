checked AS (
    SELECT *,
        coalesce(emp_name, '') <> '' AS name_present,
        NOT regexp_matches(coalesce(emp_name, ''), '[^a-zA-Z ]') AS name_letters,
        CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dob, '%Y-%m-%d')::DATE END AS birth,
        CASE WHEN regexp_full_match(salary, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(salary) AS DOUBLE) END AS amount,
        name_present AND name_letters AND birth IS NOT NULL AS is_valid
    FROM emp_rows
),
landed AS (
    SELECT checked.*, site, landed_at, header_names FROM checked JOIN emp_files USING (file_path)
),
processed AS (
    SELECT file_path, nullif(emp_id, '') AS emp_id, nullif(emp_name, '') AS emp_name, nullif(dob, '') AS dob,
        nullif(email, '') AS email, nullif(salary, '') AS salary,
        name_present::INT AS emp_name_null_check_flag, name_letters::INT AS emp_name_char_check_flag,
        (birth IS NOT NULL)::INT AS dob_date_check_flag
    FROM checked
)
