WITH
-- include: employees
, daily AS (
    SELECT site, landed_at::DATE AS landing_date, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS rejected_rows
    FROM landed GROUP BY ALL
)
SELECT d.site, d.landing_date, d.row_count, d.rejected_rows, d.rejected_rows / d.row_count AS reject_rate,
    sum(b.rejected_rows) / sum(b.row_count) AS baseline_rate,
    coalesce(d.rejected_rows * sum(b.row_count) > 2 * sum(b.rejected_rows) * d.row_count, false) AS alert
FROM daily d LEFT JOIN daily b ON b.site = d.site AND d.landing_date - b.landing_date BETWEEN 1 AND 7
GROUP BY d.site, d.landing_date, d.row_count, d.rejected_rows
