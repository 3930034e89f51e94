SELECT file_path,
    CASE WHEN landed_at IS NULL THEN 'missing' WHEN count(request_id) = 0 THEN 'unrequested' ELSE 'present' END AS status,
    count(DISTINCT request_id) AS requests, min(requested_at) AS first_requested_at, landed_at,
    CASE WHEN landed_at IS NULL THEN 'File does not exist: ' || file_path END AS error
FROM (SELECT file_path, landed_at, request_id, requested_at FROM deliveries FULL JOIN intake_requests USING (file_path))
GROUP BY file_path, landed_at
