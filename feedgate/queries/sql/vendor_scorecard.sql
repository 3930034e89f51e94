WITH
-- include: vendors
,
-- include: summaries
SELECT c.contract_id, count(f.file_path) AS files, count(*) FILTER (accepted) AS accepted_files,
    accepted_files / nullif(count(f.file_path), 0) AS acceptance_rate,
    coalesce(sum(s.row_count), 0)::BIGINT AS row_count, coalesce(sum(s.incomplete_rows), 0)::BIGINT AS incomplete_rows,
    count(*) FILTER (duplicate_rows) AS duplicate_row_files, count(*) FILTER (duplicate_keys) AS duplicate_key_files
FROM vendor_contracts c LEFT JOIN files f USING (contract_id) LEFT JOIN summaries s USING (file_path)
GROUP BY c.contract_id
