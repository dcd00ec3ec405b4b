-- uses: table_rows typed_rows
SELECT product_code, product_name, stock_brand
FROM catalog
LEFT JOIN (SELECT DISTINCT product_code, brand AS stock_brand FROM stock
           WHERE brand IS NOT NULL) USING (product_code)
