WITH
-- include: vendors
, cells AS (
    SELECT file_path, array_to_string(list_sort(header), ',') AS layout, unnest(header) AS column_name,
        unnest(own_values) AS value
    FROM vendor_rows
),
formats AS (
    SELECT *, CASE
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN 'yyyy-MM-dd HH:mm:ss'
        WHEN regexp_full_match(value, '\d{4}-\d\d') AND try_strptime(value, '%Y-%m') IS NOT NULL THEN 'yyyy-MM'
        WHEN regexp_full_match(value, '\d\d/\d\d/\d{4}') AND try_strptime(value, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
        WHEN regexp_full_match(value, '\d\d-\d\d-\d{4}') AND try_strptime(value, '%d-%m-%Y') IS NOT NULL THEN 'dd-MM-yyyy'
    END AS format
    FROM cells
),
counted AS (SELECT *, count(format) OVER (PARTITION BY layout, column_name, format) AS format_uses FROM formats)
SELECT layout, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    50 * null_rows <= row_count AS mandatory,
    mandatory AND 20 * count(DISTINCT (file_path, value)) FILTER (value IS NOT NULL) >= 19 * count(value) AS key_candidate,
    CASE WHEN 10 * max(format_uses) >= 9 * count(value) THEN arg_max(format, format_uses) END AS date_format
FROM counted GROUP BY layout, column_name
