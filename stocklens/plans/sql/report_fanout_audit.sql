-- uses: table_rows typed_rows report_rows
-- Counts the rows that the report really has.
SELECT product_code, count(DISTINCT stock_src_order) AS stock_rows,
       count(DISTINCT order_src_order) AS open_lines, count(DISTINCT sales_brand) AS sales_brands,
       count(DISTINCT stock_brand) AS stock_brands, count(*) AS report_rows, total_qty,
       (sum(total_qty) - total_qty)::BIGINT AS extra_qty
FROM advised GROUP BY product_code, total_qty
HAVING report_rows > 1 AND (count(stock_src_order) + count(order_src_order) > 0
                            OR product_code IN (SELECT product_code FROM sales))
