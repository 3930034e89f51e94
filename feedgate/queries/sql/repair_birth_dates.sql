WITH
-- include: employees
, shaped AS (
    SELECT file_path, line_no, dob, regexp_replace(trim(dob, ' '), ' 00:00:00$', '') AS text,
        regexp_full_match(text, '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d{8}') AS year_first,
        regexp_full_match(text, '\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}') AS year_last,
        CASE WHEN year_first OR year_last THEN
            CASE WHEN regexp_full_match(text, '\d{8}') THEN [text[1:4], text[5:6], text[7:8]]
                ELSE regexp_split_to_array(text, '[-/]') END
        END AS p
    FROM checked WHERE dob <> '' AND birth IS NULL
),
decided AS (
    SELECT *, CASE
        WHEN year_first THEN 'year_first'
        WHEN p[1]::INT > 12 THEN 'day_first'
        WHEN p[2]::INT > 12 THEN 'month_first'
        WHEN count(*) FILTER (year_last AND p[1]::INT <= 12 AND p[2]::INT > 12) OVER (PARTITION BY file_path)
            > count(*) FILTER (year_last AND p[1]::INT > 12 AND p[2]::INT <= 12) OVER (PARTITION BY file_path)
            THEN 'month_first'
        ELSE 'day_first'
    END AS reading
    FROM shaped
)
SELECT file_path, line_no, dob,
    try_strptime(CASE reading
        WHEN 'year_first' THEN p[1] || '-' || p[2] || '-' || p[3]
        WHEN 'month_first' THEN p[3] || '-' || p[1] || '-' || p[2]
        ELSE p[3] || '-' || p[2] || '-' || p[1]
    END, '%Y-%m-%d')::DATE AS repaired_dob,
    CASE WHEN repaired_dob IS NULL THEN 'none' ELSE reading END AS method
FROM decided
