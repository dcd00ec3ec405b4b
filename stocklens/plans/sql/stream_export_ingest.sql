-- uses: file_rows typed_rows
SELECT folder, src_order AS line_no, product_code, brand, qty AS quantity, invoice_date
FROM sales WHERE missing_columns IS NULL
