WITH
-- include: vendors
,
-- include: verdicts
, attempts AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY requested_at, request_id) AS attempt
    FROM (SELECT DISTINCT request_id, file_path, requested_at FROM intake_requests)
)
SELECT requested_at::DATE AS request_date, outcome, count(*) AS requests, count(DISTINCT file_path) AS files,
    count(*) FILTER (attempt > 1) AS retries
FROM attempts JOIN verdicts USING (file_path)
GROUP BY ALL
