SELECT file_path, CASE WHEN header_line IS NULL THEN 'File size is 0 bytes' END AS error FROM deliveries
