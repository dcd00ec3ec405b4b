-- uses: table_rows typed_rows
SELECT product_code, total_qty, src_order AS order_src_order, po_number, in_transit
FROM demand FULL JOIN open_lines USING (product_code)
