WITH
-- include: employees
, latest AS (
    SELECT * FROM landed WHERE is_valid AND emp_id <> ''
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT site, (floor(trunc((DATE '2025-05-26' - birth) / 365.25) / 10) * 10)::INT AS age_band, count(*) AS employees,
    count(amount) AS with_salary, avg(amount) AS mean_salary, median(amount) AS median_salary
FROM latest GROUP BY ALL
