-- uses: table_rows typed_rows
SELECT DISTINCT product_code, brand FROM stock WHERE brand IS NOT NULL
