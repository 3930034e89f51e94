WITH
-- include: vendors
,
-- include: exceptions
SELECT file_path, line_no, exception FROM exceptions
