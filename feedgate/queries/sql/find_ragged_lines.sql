WITH
-- include: vendors
SELECT file_path, line_no, len(header)::INT AS expected_fields, len(fields)::INT AS found_fields,
    list_filter(fields, lambda field, i: i > len(header) AND field <> '') <> [] AS loses_data
FROM vendor_rows WHERE len(fields) <> len(header)
