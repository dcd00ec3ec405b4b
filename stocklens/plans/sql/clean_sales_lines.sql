-- uses: table_rows typed_rows
SELECT src_order, product_code, brand, qty AS quantity, invoice_date, month FROM invoiced
