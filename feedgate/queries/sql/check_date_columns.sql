WITH
-- include: vendors
,
-- include: dates
SELECT file_path, line_no, column_name, value AS bad_value, is_timestamp, fits_format
FROM tested_dates WHERE value IS NOT NULL AND NOT (is_timestamp AND fits_format)
