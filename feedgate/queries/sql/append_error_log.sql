WITH
-- include: vendors
,
-- include: verdicts
SELECT file_path, CASE WHEN outcome = 'unreadable' THEN error || ': Not a gzipped file' ELSE error END AS errors
FROM (SELECT DISTINCT request_id, file_path FROM intake_requests) JOIN verdicts USING (file_path)
