WITH
-- include: vendors
, cells AS (
    SELECT contract_id, column_name, value,
        list_filter(date_columns, lambda d: d.column_name = column_name)[1].date_format AS date_format,
        regexp_full_match(value, '-?\d{1,18}') AS is_whole, regexp_full_match(value, '-?\d{1,18}(\.\d+)?') AS is_decimal
    FROM (
        SELECT contract_id, date_columns, unnest(expected_headers) AS column_name, unnest(contract_values) AS value
        FROM vendor_rows WHERE accepted
    )
),
typed AS (
    SELECT *, CASE
        WHEN date_format LIKE '%HH%' THEN 'timestamp'
        WHEN date_format IS NOT NULL THEN 'date'
        WHEN count(value) OVER whole = 0 THEN 'string'
        WHEN 100 * count_if(is_whole) OVER whole >= 95 * count(value) OVER whole THEN 'bigint'
        WHEN 100 * count_if(is_decimal) OVER whole >= 95 * count(value) OVER whole THEN 'double'
        ELSE 'string'
    END AS data_type
    FROM cells WINDOW whole AS (PARTITION BY contract_id, column_name)
),
converted AS (
    SELECT *, CASE WHEN data_type = 'bigint' AND is_whole OR data_type = 'double' AND is_decimal THEN value::DOUBLE END AS number,
        CASE WHEN regexp_full_match(value, regexp_replace(replace(date_format, '.', '\.'), '[yMdHms]', '\\d', 'g')) THEN
            CASE date_format
                WHEN 'yyyy-MM-dd' THEN try_strptime(value, '%Y-%m-%d')
                WHEN 'yyyy-MM-dd HH:mm:ss' THEN try_strptime(value, '%Y-%m-%d %H:%M:%S')
                WHEN 'yyyy-MM' THEN try_strptime(value, '%Y-%m')
                WHEN 'dd/MM/yyyy' THEN try_strptime(value, '%d/%m/%Y')
                WHEN 'dd-MM-yyyy' THEN try_strptime(value, '%d-%m-%Y')
                ELSE error('No SQL for the format ' || date_format)
            END
        END AS time
    FROM typed
)
SELECT contract_id, column_name, data_type,
    count(value) FILTER (data_type = 'string' OR number IS NOT NULL OR time IS NOT NULL) AS filled_values,
    count(value) - filled_values AS lost_values, fsum(number) AS number_sum, min(time) AS earliest, max(time) AS latest
FROM converted
GROUP BY contract_id, column_name, data_type
