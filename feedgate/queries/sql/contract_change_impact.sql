WITH
-- include: vendors
,
-- include: drafts
, usable AS (
    SELECT config_path FROM draft_lists WHERE well_formed
    EXCEPT SELECT config_path FROM draft_entries WHERE file_name_pattern IS NULL OR expected_headers IS NULL
),
replayed AS (
    SELECT u.config_path, f.file_path, f.contract_id, f.accepted, e.entry_no,
        e.entry_no IS NOT NULL AND readable
            AND list_has_all(header, e.expected_headers) AND list_has_all(e.expected_headers, header)
            AND CASE e.compression WHEN 'gzip' THEN named_gzip WHEN 'none' THEN NOT named_gzip ELSE true END AS draft_accepts
    FROM usable u CROSS JOIN files f
    LEFT JOIN draft_entries e ON e.config_path = u.config_path AND regexp_matches(file_name, '^(?:' || e.file_name_pattern || ')')
    QUALIFY row_number() OVER (PARTITION BY u.config_path, f.file_path ORDER BY e.entry_no) = 1
)
SELECT config_path, file_path, CASE WHEN draft_accepts THEN 'newly_accepted' ELSE 'newly_rejected' END AS change,
    contract_id AS live_contract_id, entry_no AS draft_entry_no,
    (SELECT count(*) FROM vendor_rows r WHERE r.file_path = replayed.file_path) AS row_count
FROM replayed WHERE draft_accepts <> accepted
