WITH
-- include: employees
,
-- include: runs
, taken AS (
    SELECT 'validate' AS job_name, validated_at AS started_at, count(*) AS taken, count(*) AS kept
    FROM checked JOIN validated_at USING (file_path) GROUP BY ALL
    UNION ALL
    SELECT 'curate', curated_at, count(*), count_if(is_valid)::BIGINT
    FROM checked JOIN curated_at USING (file_path) GROUP BY ALL
)
SELECT run_id, job_name, coalesce(taken, 0) AS rows_in, coalesce(kept, 0) AS rows_out, rows_in - rows_out AS rows_dropped,
    CASE WHEN run_state <> 'SUCCEEDED' THEN 'stopped' WHEN rows_in = 0 THEN 'idle' ELSE 'processed' END AS outcome
FROM job_runs LEFT JOIN taken USING (job_name, started_at)
