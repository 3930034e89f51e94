SELECT file_path,
    CASE WHEN header_line IS NOT NULL AND file_path LIKE '%.gz' AND codec <> 'gzip' THEN 'Failed to read file' END AS error
FROM deliveries
