-- uses: table_rows typed_rows
SELECT src_order, product_code, qty AS available_qty, is_inactive FROM stock
