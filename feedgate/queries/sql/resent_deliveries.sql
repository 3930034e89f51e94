WITH
-- include: vendors
, contents AS (
    SELECT file_path, landed_at, header_line, list(line_text ORDER BY line_text) AS lines FROM vendor_rows GROUP BY ALL
)
SELECT file_path, first_value(file_path) OVER w AS original_path,
    date_sub('second', first_value(landed_at) OVER w, landed_at) AS seconds_later, len(lines) AS row_count
FROM contents
WINDOW w AS (PARTITION BY header_line, lines ORDER BY landed_at, file_path)
QUALIFY row_number() OVER w > 1
