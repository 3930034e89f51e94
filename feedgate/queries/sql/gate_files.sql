WITH
-- include: vendors
,
-- include: verdicts
SELECT verdicts.* FROM verdicts SEMI JOIN deliveries USING (file_path)
