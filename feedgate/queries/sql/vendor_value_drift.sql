WITH
-- include: vendors
, cells AS (
    SELECT *, regexp_full_match(value, '-?\d+(\.\d+)?') AS is_number,
        CASE WHEN 10 * count_if(is_number) OVER whole >= 9 * count(*) OVER whole THEN 'number' ELSE 'category' END AS kind
    FROM (
        SELECT contract_id, date_trunc('week', landed_at)::DATE AS week_start, date_columns,
            unnest(expected_headers) AS column_name, unnest(contract_values) AS value
        FROM vendor_rows WHERE accepted
    )
    WHERE value IS NOT NULL AND NOT coalesce(list_contains(list_transform(date_columns, lambda d: d.column_name), column_name), false)
    WINDOW whole AS (PARTITION BY contract_id, column_name)
),
counted AS (
    SELECT contract_id, column_name, kind, week_start, count(*) AS n,
        CASE WHEN kind = 'number' THEN value::DOUBLE END AS x, CASE WHEN kind = 'category' THEN value END AS label
    FROM cells WHERE is_number OR kind = 'category' GROUP BY ALL
),
compared AS (
    SELECT contract_id, column_name, kind, w.week_start, x, label,
        coalesce(sum(n) FILTER (c.week_start = w.week_start), 0) AS in_week,
        coalesce(sum(n) FILTER (c.week_start < w.week_start), 0) AS in_baseline
    FROM (SELECT DISTINCT contract_id, column_name, week_start FROM counted) w JOIN counted c USING (contract_id, column_name)
    GROUP BY ALL
),
shares AS (
    SELECT *, (sum(in_week) OVER week)::BIGINT AS week_values, (sum(in_baseline) OVER week)::BIGINT AS baseline_values,
        in_week / week_values - in_baseline / baseline_values AS gap
    FROM compared WINDOW week AS (PARTITION BY contract_id, column_name, week_start)
    QUALIFY baseline_values > 0
),
gaps AS (
    SELECT contract_id, column_name, week_start, kind, week_values, baseline_values,
        sum(gap) OVER (PARTITION BY contract_id, column_name, week_start ORDER BY x) AS gap
    FROM shares WHERE kind = 'number'
    UNION ALL
    SELECT contract_id, column_name, week_start, kind, week_values, baseline_values, sum(gap)
    FROM shares WHERE kind = 'category'
    GROUP BY contract_id, column_name, week_start, kind, week_values, baseline_values,
        CASE WHEN 100 * in_baseline >= baseline_values THEN label END
)
SELECT * EXCLUDE (gap), CASE WHEN kind = 'number' THEN max(abs(gap)) ELSE sum(abs(gap)) / 2 END AS distance
FROM gaps
GROUP BY contract_id, column_name, week_start, kind, week_values, baseline_values
