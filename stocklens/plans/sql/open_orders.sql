-- uses: table_rows typed_rows
SELECT src_order, product_code, status, po_number, in_transit FROM open_lines
