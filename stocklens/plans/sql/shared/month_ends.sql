-- The archived stock rows and each product's stock at the end of each month.
snapshots AS (SELECT * FROM typed WHERE product_code IS NOT NULL AND source = 'snapshots'),
month_ends AS (
    SELECT product_code, date_trunc('month', snapshot_date)::DATE AS month,
           first(qty ORDER BY snapshot_date DESC, src_order) AS stock
    FROM snapshots GROUP BY 1, 2
)
