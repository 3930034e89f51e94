validated_at AS (
    SELECT file_path, min(started_at) AS validated_at
    FROM emp_files JOIN job_runs ON started_at >= landed_at
    WHERE job_name = 'validate' AND run_state = 'SUCCEEDED'
    GROUP BY ALL
),
curated_at AS (
    SELECT file_path, min(started_at) AS curated_at
    FROM validated_at JOIN job_runs ON started_at > validated_at
    WHERE job_name = 'curate' AND run_state = 'SUCCEEDED'
    GROUP BY ALL
)
