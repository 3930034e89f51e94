-- Expects processing_days (file_path, processed_date).
curated AS (
    SELECT nullif(emp_id, '') AS employee_id, emp_name AS employee_name, birth AS date_of_birth, amount AS salary,
        processed_date, trunc((processed_date - birth) / 365.25)::INT AS age,
        year(processed_date)::INT AS year, month(processed_date)::INT AS month, day(processed_date)::INT AS day
    FROM checked JOIN processing_days USING (file_path)
    WHERE is_valid
)
