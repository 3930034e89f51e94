WITH
-- include: vendors
, sent AS (SELECT DISTINCT contract_id, landed_at::DATE AS day FROM files WHERE contract_id IS NOT NULL),
span AS (
    SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM deliveries
),
usual AS (
    SELECT contract_id, weekday FROM (SELECT contract_id, dayofweek(day) AS weekday, count(*) AS days FROM sent GROUP BY ALL)
    WHERE 2 * days >= (SELECT count(*) FROM span WHERE dayofweek(span.day) = weekday)
)
SELECT u.contract_id, span.day AS missing_date,
    (SELECT max(day) FROM sent s WHERE s.contract_id = u.contract_id AND s.day < span.day) AS last_delivery_date,
    (SELECT min(day) FROM sent s WHERE s.contract_id = u.contract_id AND s.day > span.day) AS next_delivery_date
FROM usual u JOIN span ON dayofweek(span.day) = weekday
WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.contract_id = u.contract_id AND s.day = span.day)
