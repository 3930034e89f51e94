SELECT d.file_path, count(DISTINCT request_id) AS timely_requests,
    date_sub('second', landed_at, min(requested_at)) AS wait_seconds, timely_requests = 0 AS alert
FROM deliveries d
LEFT JOIN intake_requests r ON r.file_path = d.file_path AND requested_at BETWEEN landed_at AND landed_at + INTERVAL 24 HOURS
GROUP BY d.file_path, landed_at
