-- uses: table_rows typed_rows
SELECT DISTINCT source, product_code, brand
FROM coded WHERE source IN ('sales', 'stock') AND brand IS NOT NULL
