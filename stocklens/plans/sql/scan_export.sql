-- uses: file_rows typed_rows
SELECT folder, src_order AS line_no, product_code, product_name, brand, raw_qty AS quantity,
       invoice_date
FROM exported WHERE source = 'sales'
