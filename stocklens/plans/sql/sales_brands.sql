-- uses: table_rows typed_rows
SELECT DISTINCT product_code, brand FROM invoiced WHERE brand IS NOT NULL
