-- uses: table_rows typed_rows report_rows
SELECT product_code, stock_src_order, order_src_order, sales_brand, stock_brand,
       total_qty, position
FROM ranked
