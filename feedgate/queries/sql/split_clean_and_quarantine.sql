WITH
-- include: vendors
,
-- include: dates
, bad_dates AS (SELECT DISTINCT file_path, line_no, true AS bad_date FROM tested_dates WHERE NOT fits_format AND value IS NOT NULL),
judged AS (
    SELECT file_path, line_no, contract_id,
        list_filter([
            CASE WHEN bad_date THEN 'bad_date' END,
            CASE WHEN count(*) OVER (PARTITION BY file_path, own_values) > 1 THEN 'duplicate_row' END,
            CASE WHEN count(*) OVER (PARTITION BY file_path, key_values) > 1 THEN 'duplicate_key' END,
            CASE WHEN null_fields <> [] THEN 'null_mandatory' END
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM vendor_rows LEFT JOIN bad_dates USING (file_path, line_no)
    WHERE accepted
)
SELECT file_path, line_no, contract_id, CASE WHEN reasons = [] THEN 'clean' ELSE 'quarantine' END AS destination, reasons
FROM judged
