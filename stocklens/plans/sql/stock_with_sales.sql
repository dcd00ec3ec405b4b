-- uses: table_rows typed_rows
SELECT product_code, src_order AS stock_src_order, catalog.product_name,
       CASE WHEN src_order IS NULL THEN 'sales_only'
            WHEN demand.total_qty IS NULL THEN 'stock_only' ELSE 'both' END AS found_in,
       coalesce(qty, 0) AS available_qty, coalesce(stock.is_inactive, false) AS is_inactive,
       coalesce(demand.total_qty, 0) AS total_qty
FROM stock FULL JOIN demand USING (product_code) LEFT JOIN catalog USING (product_code)
