-- uses: table_rows typed_rows product_rows
SELECT ['class', 'brand', NULL, 'total'][grouping(brand, abc_qty) + 1] AS level, brand, abc_qty,
       count(*) AS n_products, count(*) FILTER (reorder) AS n_reorder,
       sum(total_qty)::BIGINT AS total_qty, sum(total_balance)::BIGINT AS total_balance,
       sum(purchase_qty)::BIGINT AS purchase_qty,
       sum(if(reorder, purchase_qty, 0))::BIGINT AS reorder_qty
FROM product_report GROUP BY ROLLUP (brand, abc_qty) HAVING count(*) > 0
