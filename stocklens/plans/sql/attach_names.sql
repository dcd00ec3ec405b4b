-- uses: table_rows typed_rows
SELECT product_code, total_qty, product_name FROM demand FULL JOIN catalog USING (product_code)
