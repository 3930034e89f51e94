-- include: dates
,
-- include: summaries
,
date_texts AS (
    SELECT file_path, line_no, string_agg(CASE
        WHEN NOT present THEN '; ' || column_name || ': Failed to parse date'
        WHEN value IS NOT NULL AND NOT is_timestamp THEN '; ' || column_name || ': Invalid date format. Expected ' || date_format
    END, '' ORDER BY slot) AS date_text
    FROM tested_dates
    GROUP BY ALL
),
exceptions AS (
    SELECT file_path, line_no, vendor_rows.contract_id, contract_values,
        coalesce(date_text, '') AS date_exception,
        coalesce(array_to_string(
            list_transform(null_fields, lambda name: '; ' || name || ': Mandatory field is null'), ''
        ), '') AS mandatory_exception,
        concat(
            date_exception,
            CASE WHEN duplicate_rows THEN '; Duplicate row detected' END,
            CASE WHEN duplicate_keys THEN '; Duplicate ' || CASE WHEN len(primary_key) = 1 THEN primary_key[1]
                ELSE '[''' || array_to_string(primary_key, ''', ''') || ''']' END || ' detected' END,
            mandatory_exception
        ) AS exception
    FROM vendor_rows JOIN summaries USING (file_path) LEFT JOIN date_texts USING (file_path, line_no)
)
