WITH
-- include: vendors
,
-- include: exceptions
SELECT file_path, line_no, date_exception AS exception FROM exceptions
