-- uses: table_rows typed_rows report_rows
SELECT product_code, stock_src_order, order_src_order, sales_brand, stock_brand,
       cover_months, reorder
FROM advised
