WITH
-- include: vendors
,
-- include: verdicts
SELECT file_path, files.contract_id, outcome,
    CASE
        WHEN header_line IS NULL THEN 'no_bytes'
        WHEN NOT readable THEN 'suffix_contradicts_content'
        WHEN header = [] THEN 'no_header'
        WHEN files.contract_id IS NULL THEN CASE
            WHEN list_sort(header) IN (SELECT list_sort(expected_headers) FROM vendor_contracts) THEN 'misnamed'
            ELSE 'unknown_feed' END
        WHEN outcome = 'compression_mismatch' THEN 'wrong_compression'
        WHEN list_sort(flatten(list_transform(header, lambda name: regexp_split_to_array(name, '[;|\t]'))))
            = list_sort(expected_headers) THEN 'wrong_delimiter'
        WHEN missing = [] AND list_filter(unexpected, lambda name: NOT regexp_full_match(name, '_c\d+')) = []
            THEN 'unnamed_columns'
        WHEN list_sort(list_transform(header, lambda name: lower(trim(name, ' '))))
            = list_sort(list_transform(expected_headers, lambda name: lower(trim(name, ' ')))) THEN 'case_or_padding'
        ELSE 'other_columns'
    END AS diagnosis,
    (SELECT count(*) FROM vendor_rows r WHERE r.file_path = files.file_path) AS row_count
FROM files JOIN verdicts USING (file_path)
WHERE NOT accepted
