WITH dated AS (
    SELECT *, try_strptime(regexp_extract(file_path, '^(\d{8})/', 1), '%Y%m%d')::DATE AS feed_date
    FROM emp_files WHERE feed_date IS NOT NULL
)
SELECT file_path, site, feed_date, greatest(landed_at::DATE - feed_date - 1, 0)::INT AS days_late,
    EXISTS (
        SELECT 1 FROM dated newer
        WHERE newer.site = f.site AND newer.feed_date > f.feed_date AND newer.landed_at < f.landed_at
    ) AS behind_newer,
    modified_at < landed_at - INTERVAL 168 HOURS AS backdated,
    (SELECT count(*) FROM emp_rows r WHERE r.file_path = f.file_path) AS row_count
FROM dated f WHERE days_late > 0 OR backdated
