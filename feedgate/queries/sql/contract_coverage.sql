WITH
-- include: vendors
, contests AS (
    SELECT m.contract_id, r.contract_id AS winner
    FROM matches m JOIN routes r USING (file_path) SEMI JOIN deliveries USING (file_path)
)
SELECT contract_id, count(winner) AS matched_files, count(*) FILTER (winner = contract_id) AS won_files,
    coalesce(list_sort(list(DISTINCT winner) FILTER (winner <> contract_id)), []) AS lost_to,
    CASE WHEN matched_files = 0 THEN 'unused' WHEN won_files = 0 THEN 'shadowed'
        WHEN won_files < matched_files THEN 'overlapping' ELSE 'clear' END AS status
FROM vendor_contracts LEFT JOIN contests USING (contract_id)
GROUP BY contract_id
