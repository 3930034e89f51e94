SELECT l_orderkey, l_linenumber,
    count(*) OVER (PARTITION BY lineitem) > 1 AS duplicate_row,
    count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS duplicate_key,
    list_filter([
        CASE WHEN l_partkey IS NULL THEN 'l_partkey' END,
        CASE WHEN l_quantity IS NULL THEN 'l_quantity' END,
        CASE WHEN l_shipdate IS NULL THEN 'l_shipdate' END
    ], lambda name: name IS NOT NULL) AS null_fields
FROM lineitem
