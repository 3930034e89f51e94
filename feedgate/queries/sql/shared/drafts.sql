draft_lists AS (
    SELECT config_path, CASE WHEN json_valid(json_text) THEN
        CASE WHEN json_type(json_text) = 'ARRAY' THEN json_extract(json_text, '$[*]') END END AS entries,
        coalesce(list_filter(entries, lambda entry: json_type(entry) <> 'OBJECT') = [], false) AS well_formed
    FROM config_drafts
),
draft_entries AS (
    SELECT config_path, entry_no::INT AS entry_no,
        entry ->> 'file_name_pattern' AS file_name_pattern,
        (entry -> 'expected_headers')::VARCHAR[] AS expected_headers,
        coalesce(entry ->> 'compression', 'none') AS compression,
        CASE WHEN json_type(entry, 'primary_key') = 'VARCHAR' THEN [entry ->> 'primary_key']
            ELSE (entry -> 'primary_key')::VARCHAR[] END AS primary_key,
        (entry -> 'mandatory_fields')::VARCHAR[] AS mandatory_fields,
        list_transform(json_extract(entry, '$.date_columns[*]'),
            lambda d: {column_name: d ->> 'column', date_format: d ->> 'format'}) AS date_columns
    FROM (
        SELECT config_path, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM draft_lists WHERE well_formed
    )
)
