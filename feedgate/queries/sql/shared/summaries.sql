summaries AS (
    SELECT file_path, contract_id, count(*) AS row_count, count_if(null_fields <> [])::BIGINT AS incomplete_rows,
        count(DISTINCT own_values) < count(*) AS duplicate_rows, count(DISTINCT key_values) < count(*) AS duplicate_keys
    FROM vendor_rows
    WHERE accepted
    GROUP BY ALL
)
