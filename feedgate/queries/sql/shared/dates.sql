date_cells AS (
    SELECT file_path, line_no, slot, entry.column_name, entry.date_format,
        list_contains(header, entry.column_name) AS present,
        own_values[list_position(header, entry.column_name)] AS value
    FROM (SELECT *, unnest(date_columns) AS entry, generate_subscripts(date_columns, 1) AS slot FROM vendor_rows)
),
tested_dates AS (
    SELECT * EXCLUDE (loose, strict_format),
        loose.y <> ''
            AND try_cast(loose.y || '-' || coalesce(nullif(loose.m, ''), '1') || '-' || coalesce(nullif(loose.d, ''), '1')
                AS TIMESTAMP) IS NOT NULL AS is_timestamp,
        regexp_full_match(value, regexp_replace(replace(date_format, '.', '\.'), '[yMdHms]', '\\d', 'g'))
            AND CASE strict_format
                WHEN '%Y-%m-%d' THEN try_strptime(value, '%Y-%m-%d')
                WHEN '%Y-%m-%d %H:%M:%S' THEN try_strptime(value, '%Y-%m-%d %H:%M:%S')
                WHEN '%Y-%m' THEN try_strptime(value, '%Y-%m')
                WHEN '%d/%m/%Y' THEN try_strptime(value, '%d/%m/%Y')
                WHEN '%d-%m-%Y' THEN try_strptime(value, '%d-%m-%Y')
                ELSE error('No SQL for the format ' || date_format)
            END IS NOT NULL AS fits_format
    FROM (
        SELECT *,
            regexp_extract(value,
                '^ *(\d{4,6})(?:-(\d\d?)(?:-(\d\d?)(?:[ T](?:[01]?\d|2[0-3])(?::[0-5]?\d){0,2})?)?)? *$',
                ['y', 'm', 'd']) AS loose,
            date_format.replace('yyyy', '%Y').replace('mm', '%i').replace('MM', '%m').replace('%i', '%M')
                .replace('dd', '%d').replace('HH', '%H').replace('ss', '%S') AS strict_format
        FROM date_cells
    )
)
