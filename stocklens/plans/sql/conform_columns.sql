-- uses: file_rows typed_rows
SELECT folder, source, src_order AS line_no, product_code, product_name, brand, po_number,
       if(source <> 'orders', qty, NULL) AS qty
FROM coded WHERE missing_columns IS NULL
