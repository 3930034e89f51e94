WITH
-- include: vendors
,
-- include: summaries
SELECT file_path, files.contract_id, accepted, coalesce(row_count, 0) AS rows_written,
    coalesce(incomplete_rows, 0) AS incomplete_rows, coalesce(duplicate_rows, false) AS duplicate_rows,
    coalesce(duplicate_keys, false) AS duplicate_keys
FROM files LEFT JOIN summaries USING (file_path)
