WITH
-- include: employees
, marked AS (
    SELECT *, min(landed_at) FILTER (NOT is_valid) OVER (PARTITION BY emp_id) AS first_rejected_at
    FROM landed WHERE emp_id <> ''
)
SELECT emp_id, count(*) FILTER (NOT is_valid) AS rejected_rows, first_rejected_at,
    min(landed_at) FILTER (is_valid AND landed_at > first_rejected_at) AS recovered_at,
    date_sub('second', first_rejected_at, recovered_at) AS seconds_to_recover, bool_or(is_valid) AS ever_valid
FROM marked WHERE first_rejected_at IS NOT NULL
GROUP BY emp_id, first_rejected_at
