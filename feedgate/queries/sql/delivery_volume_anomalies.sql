WITH
-- include: vendors
, daily AS (
    SELECT f.contract_id, f.landed_at::DATE AS landing_date, count(line_no) AS row_count
    FROM files f LEFT JOIN vendor_rows USING (file_path)
    WHERE f.contract_id IS NOT NULL GROUP BY ALL
)
SELECT d.contract_id, d.landing_date, d.row_count,
    CASE WHEN count(b.row_count) >= 3 THEN median(b.row_count)::DOUBLE END AS usual_rows,
    CASE WHEN usual_rows IS NULL THEN 'unknown' WHEN d.row_count > 3 * usual_rows THEN 'surge'
        WHEN 3 * d.row_count < usual_rows THEN 'drop' ELSE 'normal' END AS verdict
FROM daily d LEFT JOIN daily b ON b.contract_id = d.contract_id AND d.landing_date - b.landing_date BETWEEN 1 AND 14
GROUP BY d.contract_id, d.landing_date, d.row_count
