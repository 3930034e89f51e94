WITH
-- include: employees
SELECT site, time_bucket(INTERVAL 6 HOURS, landed_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (NOT (name_present AND name_letters)) AS bad_names, count(*) FILTER (birth IS NULL) AS bad_dates,
    count(*) FILTER (is_valid) AS valid_rows
FROM landed GROUP BY ALL
