-- uses: table_rows typed_rows
WITH flags(column_name, raw_value, reads_true) AS (
    SELECT 'status', status, is_open FROM typed WHERE source = 'orders'
    UNION ALL
    SELECT 'in_transit', raw_transit, in_transit FROM typed WHERE is_open
    UNION ALL
    SELECT 'is_inactive', raw_inactive, is_inactive FROM typed WHERE source = 'stock'
)
SELECT column_name, raw_value, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, reads_true
FROM flags GROUP BY column_name, raw_value, reads_true
