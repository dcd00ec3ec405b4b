-- uses: table_rows typed_rows
SELECT product_code, sales_brand, has_sale, total_qty
FROM (SELECT product_code, count(invoice_date) > 0 AS has_sale,
             sum(if(in_window, qty, 0))::BIGINT AS total_qty FROM invoiced GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT product_code, brand AS sales_brand FROM invoiced
           WHERE brand IS NOT NULL) USING (product_code)
