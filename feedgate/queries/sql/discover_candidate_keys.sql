WITH
-- include: vendors
, distinct_rows AS (
    SELECT * FROM (SELECT DISTINCT contract_id, file_path, contract_values FROM vendor_rows WHERE accepted)
    QUALIFY count(*) OVER (PARTITION BY file_path) > 1
),
masks AS (SELECT contract_id, unnest(range(1, 1 << len(expected_headers))) AS mask FROM vendor_contracts),
per_file AS (
    SELECT contract_id, mask, file_path,
        count(DISTINCT list_filter(contract_values, lambda value, i: (mask >> (i - 1)) & 1 = 1)) = count(*) AS is_unique
    FROM distinct_rows JOIN masks USING (contract_id) GROUP BY contract_id, mask, file_path
),
candidates AS (
    SELECT contract_id, mask, count(*) AS files, count(*) FILTER (is_unique) AS unique_files
    FROM per_file GROUP BY ALL HAVING 4 * unique_files >= 3 * count(*)
),
minimal AS (
    SELECT c.*, primary_key, list_filter(expected_headers, lambda name, i: (mask >> (i - 1)) & 1 = 1) AS names
    FROM candidates c JOIN vendor_contracts USING (contract_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates s WHERE s.contract_id = c.contract_id AND s.mask <> c.mask AND s.mask & c.mask = s.mask
    )
)
SELECT contract_id, array_to_string(names, ',') AS key_columns, files, unique_files,
    list_sort(names) = list_sort(primary_key) AS is_declared
FROM minimal
