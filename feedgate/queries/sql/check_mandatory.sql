WITH
-- include: vendors
,
-- include: exceptions
SELECT file_path, line_no, mandatory_exception AS exception FROM exceptions
