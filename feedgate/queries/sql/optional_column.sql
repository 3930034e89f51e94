WITH
-- include: employees
SELECT amount AS salary, NULL::DOUBLE AS bonus, file_path, line_no FROM checked
