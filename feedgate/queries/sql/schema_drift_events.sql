WITH paired AS (
    SELECT *, lag(file_path) OVER w AS previous_file_path, lag(header_names) OVER w AS old_names
    FROM emp_files WHERE header_names <> []
    WINDOW w AS (PARTITION BY site ORDER BY landed_at, file_path)
)
SELECT file_path, site, landed_at, previous_file_path,
    list_filter(header_names, lambda name: NOT list_contains(old_names, name)) AS added,
    list_filter(old_names, lambda name: NOT list_contains(header_names, name)) AS removed,
    list_filter(header_names, lambda name: list_contains(old_names, name))
        <> list_filter(old_names, lambda name: list_contains(header_names, name)) AS reordered
FROM paired WHERE previous_file_path IS NOT NULL AND header_names <> old_names
