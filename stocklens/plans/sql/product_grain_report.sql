-- uses: table_rows typed_rows product_rows
SELECT * FROM product_report
